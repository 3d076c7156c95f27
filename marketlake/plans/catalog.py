"""Crawl the course catalog, audit the crawls, and maintain one row per course."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from marketlake.operators.courses import (
    CRAWL_KEY,
    LINK_PREFIX,
    OBSERVATION_ORDER,
    course_link,
    flatten_products,
    plan_crawls,
    extract_observations,
    parse_products,
)
from marketlake.operators.joins import lookup
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.ranges import find_gaps
from marketlake.session import cached, run_concurrently
from marketlake.sinks.csv_export import CsvExport
from marketlake.sinks.tables import KeyedTable
from marketlake.sinks.versioned import SideOutputs
from marketlake.sources.catalog_api import CatalogApi, RecordedCatalogApi
from marketlake.storage import materialize


def export_catalog(
    api: CatalogApi,
    categories: Sequence[str] | None,
    export: CsvExport,
    side_outputs: SideOutputs,
    link_prefix: str = LINK_PREFIX,
) -> None:
    """Discover and fetch each category's pages, and write its courses to one file in page order.

    Failed and missing pages are skipped and recorded in a side output. Only the latest non-empty
    crawl of each category is exported, so a failed crawl never empties an existing file.
    """
    plans = side_outputs.write("crawl_plans", plan_crawls(api.first_calls(categories)))
    with cached(parse_products(api.pages(plans))) as pages:
        non_empty_pages = pages.filter(array_size("products") > 0)
        latest_crawls = non_empty_pages.groupBy("category").agg(
            F.max("crawl_id").alias("crawl_id")
        )
        courses = flatten_products(
            lookup(non_empty_pages, latest_crawls, CRAWL_KEY, "left_semi")
        )
        courses_with_links = courses.withColumn("link", course_link(link_prefix))
        run_concurrently(
            pages.sparkSession,
            lambda: export.write(
                courses_with_links, "category", ["page_no", "position"]
            ),
            lambda: side_outputs.write("pages_to_fetch", pages_to_fetch(plans, pages)),
        )


def audit_crawls(calls: DataFrame, side_outputs: SideOutputs) -> DataFrame:
    """Reconcile each crawl's planned pages and reported course count with the fetched data.

    A crawl without a valid first call has null counts. Pages to refetch go to a side output.
    """
    api = RecordedCatalogApi(calls)
    key = list(CRAWL_KEY)
    all_crawls = calls.select(*key).distinct()
    plans = all_crawls.join(plan_crawls(api.first_calls(None)), key, "left")
    plans = side_outputs.write("crawl_plans", plans)
    pages = materialize(parse_products(api.pages(plans), ["id"]), "catalog-pages")
    side_outputs.write("pages_to_fetch", pages_to_fetch(plans, pages))

    page_counts = pages.groupBy(*key).agg(
        count("products").alias("good_pages"),
        count_if(isnull("products")).alias("failed_pages"),
        F.sum(array_size("products")).alias("products"),
    )
    id_counts = flatten_products(pages, ["id"]).groupBy(*key)
    id_counts = id_counts.agg(count_distinct("id").alias("distinct_ids"))
    planned_pages = col("planned_pages")
    good_pages = col("good_pages")
    zero_filled_counts = {
        name: when(planned_pages.isNotNull(), coalesce(name, lit(0)))
        for name in ("good_pages", "failed_pages", "products", "distinct_ids")
    }
    crawl_counts = plans.join(page_counts, key, "left").join(id_counts, key, "left")
    is_complete = (good_pages == planned_pages) & (
        col("distinct_ids") == col("stated_count")
    )
    return crawl_counts.withColumns(zero_filled_counts).select(
        *key,
        "stated_count",
        "planned_pages",
        "good_pages",
        (planned_pages - good_pages - col("failed_pages")).alias("missing_pages"),
        "failed_pages",
        "products",
        "distinct_ids",
        is_complete.eqNullSafe(True).alias("complete"),
    )


def pages_to_fetch(plans: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each crawl's outstanding pages as ranges from ``first_page`` to ``last_page``.

    ``problem`` is 'failed', 'missing', or 'no_plan' if the whole crawl must be restarted.
    """
    sentinel_page_no = explode(array(lit(0), col("planned_pages") + 1)).alias("page_no")
    sentinels = plans.filter(isnotnull("planned_pages")).select(
        *CRAWL_KEY, sentinel_page_no
    )
    missing = find_gaps(
        sentinels.union(pages.select(*CRAWL_KEY, "page_no")), CRAWL_KEY, "page_no"
    )
    failed = pages.filter(isnull("products"))
    unplanned = plans.filter(isnull("planned_pages"))
    return (
        missing.select(*CRAWL_KEY, "first", "last", lit("missing"))
        .union(failed.select(*CRAWL_KEY, "page_no", "page_no", lit("failed")))
        .union(unplanned.select(*CRAWL_KEY, lit(None), lit(None), lit("no_plan")))
        .toDF(*CRAWL_KEY, "first_page", "last_page", "problem")
    )


def upsert_courses(
    calls: DataFrame, table: KeyedTable, link_prefix: str = LINK_PREFIX
) -> None:
    """Upsert the courses from the given pages into the keyed course table.

    Each row records where it was observed, so loads are idempotent and order-independent.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        timestamp_aggs = {
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
        }
        return get_latest_by_key(df, table.key, OBSERVATION_ORDER, **timestamp_aggs)

    fetched_at = col("fetched_at")
    new_cols = {
        "link": course_link(link_prefix),
        "first_seen": fetched_at,
        "last_seen": fetched_at,
    }
    batch = deduplicate(
        extract_observations(calls).withColumns(new_cols).select(*table.schema.names)
    )
    table.merge(
        batch, lambda existing, updates, _: deduplicate(existing.unionByName(updates))
    )
