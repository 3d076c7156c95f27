"""Queries that export, audit and analyze the recorded course catalog crawls."""

from pyspark.sql import DataFrame, SparkSession

from marketlake import tables
from marketlake.operators.courses import OBSERVATION_ORDER
from marketlake.plans import catalog
from marketlake.queries.run import QueryRun, split_into_two_loads
from marketlake.reports import courses
from marketlake.sources.catalog_api import RecordedCatalogApi
from marketlake.sources.inputs import read_input


def export_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export courses to one CSV file per category and return the exported rows."""
    run = QueryRun(spark, data_dir)
    export = tables.course_export(spark, run.path("export"))
    catalog.export_catalog(
        RecordedCatalogApi(run.input("catalog_pages")), None, export, run.aside
    )
    return export.read()


def upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawls in two batches and return the table, with one row per course."""
    run = QueryRun(spark, data_dir)
    table = run.keyed(tables.keyed_courses, "catalog_pages")
    for batch in split_into_two_loads(run.input("catalog_pages"), "page_id"):
        catalog.upsert_courses(batch, table)
    return table.read().drop(*OBSERVATION_ORDER)


def catalog_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl's planned pages and reported course count with what it fetched."""
    run = QueryRun(spark, data_dir)
    return catalog.audit_crawls(run.input("catalog_pages"), run.aside)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses added, removed or changed between consecutive crawls."""
    return courses.diff_crawls(read_input(spark, data_dir, "catalog_pages"))


def catalog_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize course count, sales, median price and rating per category."""
    return courses.summarize_categories(read_input(spark, data_dir, "catalog_pages"))


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling published courses per category."""
    return courses.rank_best_sellers(read_input(spark, data_dir, "catalog_pages"))


def course_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each course ID to its lineage across renames and relaunches."""
    return courses.resolve_lineages(read_input(spark, data_dir, "catalog_pages"))
