"""Course catalog reports, built from the raw pages of all crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from marketlake.operators.components import connected_components
from marketlake.operators.courses import (
    CRAWL_KEY,
    get_latest_observations,
    extract_observations,
)
from marketlake.operators.joins import balanced_join, lookup
from marketlake.operators.median import exact_median
from marketlake.storage import materialize

PUBLISHED = "PUBLISHED"
_TRACKED_COLUMNS = ("price", "status", "sold_num")


def summarize_categories(pages: DataFrame) -> DataFrame:
    """Summarize each category's size, owners, sales, revenue, median price and weighted rating.

    Revenue is calculated at list price.
    """
    columns = [
        "status",
        "owner_name",
        "sold_num",
        "price",
        "average_rating",
        "num_rating",
    ]
    courses = materialize(
        get_latest_observations(pages, ["category", "id"], columns), "courses"
    )
    weight = when(
        isnotnull("average_rating") & (col("num_rating") > 0), col("num_rating")
    )
    totals = courses.groupBy("category").agg(
        count("*").alias("courses"),
        count_if(col("status") == PUBLISHED).alias("published"),
        count_distinct("owner_name").alias("owners"),
        F.sum("sold_num").alias("sold"),
        F.sum(col("price") * col("sold_num")).alias("revenue"),
        (F.sum(col("average_rating") * weight) / F.sum(weight.cast("double"))).alias(
            "rating"
        ),
    )
    summary = totals.join(
        exact_median(courses, ["category"], "price"), "category", "left"
    )
    return summary.select(
        *totals.columns[:-1], col("median").alias("median_price"), "rating"
    )


def rank_best_sellers(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best-selling published courses per category.

    Each task shuffles only its local top N rows for the ranking.
    """
    columns = ["title", "owner_name", "price", "sold_num"]
    courses = get_latest_observations(pages, ["category", "id"], [*columns, "status"])
    rank_window = Window.partitionBy("category").orderBy(desc("sold_num"), "id")
    return (
        courses.filter((col("status") == PUBLISHED) & isnotnull("sold_num"))
        .select(
            "category", row_number().over(rank_window).alias("place"), "id", *columns
        )
        .filter(col("place") <= top_n)
    )


def diff_crawls(pages: DataFrame) -> DataFrame:
    """Return the courses each crawl added, removed or changed since its category's prior crawl."""
    courses = materialize(
        get_latest_observations(pages, [*CRAWL_KEY, "id"], _TRACKED_COLUMNS), "courses"
    )
    window = Window.partitionBy("category").orderBy("crawl_id")
    crawls = (
        courses.select(*CRAWL_KEY)
        .distinct()
        .withColumns(
            {
                "previous": lag("crawl_id").over(window),
                "next": lead("crawl_id").over(window),
            }
        )
    )
    snapshots = lookup(courses, crawls, CRAWL_KEY).withColumn(
        "values", struct(*_TRACKED_COLUMNS)
    )
    join_keys = ["category", "crawl_id", "id"]
    previous = snapshots.dropna(subset="next").select(
        "category", "next", "id", "values"
    )
    current = snapshots.dropna(subset="previous").select(*join_keys, "values")
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    diff_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    joined = previous.toDF(*join_keys, "old").join(
        current.toDF(*join_keys, "new"), join_keys, "full"
    )
    return joined.select(*join_keys, change.alias("change"), *diff_columns).dropna(
        subset="change"
    )


def resolve_lineages(pages: DataFrame) -> DataFrame:
    """Group course IDs that ever shared a name into lineages, to track renames and relaunches.

    Each ID is linked only to the minimum ID for each of its names, which yields the same connected
    components as linking all pairs.
    """
    names = materialize(
        extract_observations(pages, ["uniquename"])
        .select("id", "uniquename")
        .distinct(),
        "names",
    )
    min_id_by_name = (
        names.dropna().groupBy("uniquename").agg(F.min("id").alias("holder"))
    )
    edges = balanced_join(names, min_id_by_name, ["uniquename"], "left").select(
        "id", "holder"
    )
    roots = connected_components(edges).toDF("id", "root")
    members = (
        edges.groupBy("id")
        .agg(count_if(col("id") == col("holder")).alias("names_held"))
        .join(roots, "id", "left")
        .withColumn("lineage_id", coalesce("root", "id"))
    )
    lineage_sizes = members.groupBy("lineage_id").agg(
        count("*").alias("lineage_ids"), F.sum("names_held").alias("lineage_names")
    )
    members_with_sizes = balanced_join(members, lineage_sizes, ["lineage_id"])
    return members_with_sizes.select("id", "lineage_id", "lineage_ids", "lineage_names")
