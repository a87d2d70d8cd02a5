"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the tables as ``<folder>/<name>.parquet``:
``landed_responses``, ``snapshots``, ``lists``, ``entries`` and ``load_log``.
Jobs that write (ingest, star build, reports, export) create a fresh
warehouse under the session's shared checkpoint folder, seeded with the
folder's raw tables, which they read but never modify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmart.functions.dates import weekly_calendar
from rankmart.plans import checks as C
from rankmart.plans import history as H
from rankmart.plans import inventory as I
from rankmart.plans import pipeline as P
from rankmart.plans import reports as R
from rankmart.plans import star as S
from rankmart.plans import corrections
from rankmart.plans.cleaning import clean_raw_tables as clean
from rankmart.plans.fields import FieldStore
from rankmart.plans.ingest import ingest, ingest_by_month, loaded_entries, manifest_rows, raw_row_counts
from rankmart.plans.people import conform_names as standard_names
from rankmart.plans.people import credited_people as credit_people
from rankmart.plans.refresh import dimension_members, refresh_star
from rankmart.plans.trace import chart_rows, traced_entries
from rankmart.plans.trace import entry_weeks as _entry_weeks
from rankmart.session import scratch_folder
from rankmart.sources import landed as L
from rankmart.sources.tables import RawTables, Warehouse, read_landed


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.read(spark, folder)


def _chart(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return chart_rows(_raw(spark, folder), entry_cols=cols or ("title", "publisher", "rank"))


def _warehouse(spark: SparkSession, folder: str, purpose: str, seeded: bool = True) -> Warehouse:
    return Warehouse(scratch_folder(spark, purpose), _raw(spark, folder) if seeded else None)


# --- landed responses -------------------------------------------------------

def landed_for_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed files answering a date of the weekly request calendar."""
    return L.landed_for_calendar(read_landed(spark, folder), weekly_calendar(spark))


def quarantine_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed files with the first reason that applies."""
    rejected = L.reject_rows(L.unique_files(read_landed(spark, folder)))
    return rejected.select("source_path", "request_date", "http_status", "reason")


def _good_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.good_results(L.unique_files(read_landed(spark, folder)))


def flatten_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per good landed file with the list-week dates of its answer."""
    return L.snapshot_rows(_good_files(spark, folder)).select(
        "source_path", "request_date", "bestsellers_date", "published_date",
        "previous_published_date", "next_published_date")


def flatten_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per list of each good landed file, with its 0-based position."""
    return L.list_rows(_good_files(spark, folder)).select(
        "source_path", "list_position", "list_id", "list_name", "display_name", "updated")


def flatten_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per book of each list of each good landed file, values kept exactly."""
    return L.entry_rows(_good_files(spark, folder)).select(
        "source_path", "list_position", "position", "rank", "rank_last_week", "weeks_on_list",
        "title", "author", "publisher", "description", "contributor", "contributor_note",
        "age_group", "book_review_link", "amazon_product_url", "first_chapter_link",
        "primary_isbn13")


def assign_lineage_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot, list and entry rows of the good files with reproducible ids and parent ids."""
    return L.lineage_ids(_good_files(spark, folder))


def response_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried at each nesting level of the good responses, and when each appeared."""
    return I.field_inventory(read_landed(spark, folder))


def infer_response_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The good responses read with an inferred schema, so later fields become columns."""
    return I.infer_responses(spark, read_landed(spark, folder), scratch_folder(spark, "inferred"))


def missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Request dates of the weekly calendar with neither a completed load nor a good landed file."""
    classified = L.with_reason(L.unique_files(read_landed(spark, folder)))
    load_log = _raw(spark, folder).load_log
    return C.missing_weeks(spark, weekly_calendar(spark), load_log, classified)


def retrieval_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly request date: where its files are expected, what landed and what was loaded."""
    classified = L.with_reason(L.unique_files(read_landed(spark, folder)))
    return C.retrieval_status(weekly_calendar(spark), _raw(spark, folder).load_log, classified)


# --- loading -----------------------------------------------------------------

def ingest_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into a new warehouse; returns the loaded book rows."""
    warehouse = _warehouse(spark, folder, "ingest", False)
    ingest(spark, read_landed(spark, folder), warehouse)
    return loaded_entries(spark, warehouse)


def ingest_in_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files in one run per month; the manifest of all runs."""
    warehouse = _warehouse(spark, folder, "ingest-runs", False)
    ingest_by_month(spark, read_landed(spark, folder), warehouse)
    return manifest_rows(spark, warehouse)


def ingest_every_field(spark: SparkSession, folder: str) -> DataFrame:
    """Load all fields of the landed responses, nested arrays as linked tables; what each column holds."""
    store = FieldStore(spark, scratch_folder(spark, "fields"))
    store.load(read_landed(spark, folder), "first")
    return store.filled_columns()


def append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every good file on top of the given raw tables, then retry each load once."""
    warehouse = _warehouse(spark, folder, "append")
    landed = read_landed(spark, folder)
    ingest(spark, landed, warehouse)
    ingest(spark, landed, warehouse, retry=True)  # replaces each load's own rows
    return raw_row_counts(spark, warehouse)


def clean_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw tables that hold each list week once; the entries that stay, with their list week."""
    cleaned = clean(_raw(spark, folder), scratch_folder(spark, "cleaned"))
    return traced_entries(cleaned, ["row_id", "load_id", "title", "rank"]).select(
        "row_id", "load_id", "published_date", "list_id", "title", "rank")


def refetched_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks and titles that landed files change in list weeks loaded before."""
    return corrections.refetched_changes(_raw(spark, folder), _good_files(spark, folder))


# --- raw-table checks ---------------------------------------------------------

def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ten data-quality checks on the raw tables, each with its failing row count."""
    return C.validate_raw_tables(_raw(spark, folder))


def incomplete_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load ids whose rows were written but whose load never completed."""
    return C.incomplete_loads(_raw(spark, folder))


def reloaded_list_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """List weeks loaded more than once, which inflate appearance counts."""
    return C.reloaded_list_weeks(_raw(spark, folder))


def orphan_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that cannot be traced to their list or snapshot row."""
    return C.orphan_entries(_raw(spark, folder))


def renamed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List numbers carrying more than one name tuple."""
    return C.renamed_lists(_raw(spark, folder).lists)


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by more than one author text (merged into one book)."""
    return C.shared_titles(_raw(spark, folder).entries)


def facts_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose list week has no calendar key, per week text."""
    return C.facts_outside_calendar(_raw(spark, folder))


def entry_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its list number and list-week dates."""
    return _entry_weeks(_raw(spark, folder))


# --- star schema ---------------------------------------------------------------

def authors_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct author texts with dense ids by name (null last)."""
    return S.authors_dimension(_raw(spark, folder).entries).df


def publishers_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct publisher texts with dense ids by name (null last)."""
    return S.publishers_dimension(_raw(spark, folder).entries).df


def books_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title with the attributes of its longest-description entry."""
    return S.books_dimension(_raw(spark, folder).entries).df


def lists_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct list identities and names keyed by list number."""
    return S.lists_dimension(_raw(spark, folder).lists)


def list_history_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the names of each list with their validity periods and read them back."""
    path = scratch_folder(spark, "list-history")
    H.list_history_dimension(_raw(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def conform_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standard spelling of every author and publisher name and read it back."""
    path = scratch_folder(spark, "names")
    standard_names(_raw(spark, folder).entries).write.parquet(path)
    return spark.read.parquet(path)


def best_sellers_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw entry with dimension keys instead of natural values."""
    return S.build_star(spark, _raw(spark, folder)).facts


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the six star tables; row counts read back from the output."""
    warehouse = _warehouse(spark, folder, "star")
    counts = S.write_star(S.build_star(spark, warehouse.raw(spark)), warehouse.star_path)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Add the landed responses to a written star; every member with its id and whether it is new."""
    warehouse = _warehouse(spark, folder, "refresh")
    S.write_star(S.build_star(spark, warehouse.seed), warehouse.star_path)
    ingest(spark, read_landed(spark, folder), warehouse)
    refresh_star(spark, warehouse)
    return dimension_members(spark, warehouse)


def validate_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Five checks on a star build: row balance, dense ids and resolvable keys."""
    raw = _raw(spark, folder)
    return C.validate_star_schema(S.build_star(spark, raw), raw.entries)


def unresolved_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How many fact rows lack each dimension key."""
    return C.unresolved_fact_keys(S.build_star(spark, _raw(spark, folder)))


def export_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw and star tables, one folder each; row counts read back."""
    warehouse = _warehouse(spark, folder, "export")
    raw = warehouse.raw(spark)
    return P.export_warehouse(spark, raw, S.build_star(spark, raw), warehouse)


# --- reports -------------------------------------------------------------------

def least_unique_book(spark: SparkSession, folder: str) -> DataFrame:
    """The three lists with the fewest distinct books in the reporting calendar."""
    return R.least_unique_book(_chart(spark, folder, "title"))


def distinct_books_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct books per list in the reporting calendar, for every list."""
    return R.distinct_books_per_list(_chart(spark, folder, "title"))


def approx_distinct_books_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct books per list (HyperLogLog++)."""
    return R.approx_distinct_books_per_list(_chart(spark, folder, "title"))


def approx_distinct_titles_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles charting per quarter (HyperLogLog++)."""
    return R.approx_distinct_titles_per_quarter(_chart(spark, folder, "title"))


def most_weeks_in_top_3(spark: SparkSession, folder: str) -> DataFrame:
    """The title with the most top-three appearances in 2022."""
    return R.most_weeks_in_top_3(_chart(spark, folder, "title", "rank"))


def top3_appearances_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Top-three appearances in 2022 for every title."""
    return R.top3_appearances_per_title(_chart(spark, folder, "title", "rank"))


def top_title_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """For every year, the titles with the most top-three appearances."""
    return R.top_title_per_year(_chart(spark, folder, "title", "rank"))


def book_quarter_best_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Best rank per title, publisher and quarter: the ranking's scoring base."""
    return R.book_quarter_best_rank(_chart(spark, folder)).withColumnRenamed(
        "publisher", "publisher_name")


def publisher_quarter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points per publisher and quarter, without the top-five cut."""
    return R.publisher_quarter_points(_chart(spark, folder)).withColumnRenamed(
        "publisher", "publisher_name")


def publishers_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top five publishers per quarter by points, ties kept, in presentation order."""
    ranked = R.publishers_rank(_chart(spark, folder)).withColumnRenamed("publisher", "publisher_name")
    return R.ordered_publishers_rank(ranked.select(
        "publisher_name", "year", "quarter", "total_points", "publishers_rank"))


def restate_publishers_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Places in the quarterly publisher ranking that differ once the landed files count too."""
    return corrections.restated_publishers_rank(_raw(spark, folder), _good_files(spark, folder))


def teams_bought(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch attribution of each 2023 title to the review team that needed it first."""
    return R.teams_bought(_chart(spark, folder, "title", "rank"))


def teams_bought_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch attribution for every year at once."""
    return R.teams_bought_by_year(_chart(spark, folder, "title", "rank"))


def prior_claim_flags(spark: SparkSession, folder: str) -> DataFrame:
    """2023 candidate rows flagged when the other rank saw the title in an earlier week."""
    return R.prior_claim_flags(_chart(spark, folder, "title", "rank"))


def list_week_number_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Titles at rank one per list and week."""
    traced = traced_entries(_raw(spark, folder), ["title", "rank"])
    return R.list_week_number_ones(traced)


def author_quarter_points(spark: SparkSession, folder: str) -> DataFrame:
    """The publisher ranking's points, per exact author text instead of per publisher."""
    chart = _chart(spark, folder, "title", "author", "rank")
    return R.publisher_quarter_points(chart, publisher="author")


def rank_history_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and week, entries whose last-week rank disagrees with the loaded week before."""
    traced = traced_entries(_raw(spark, folder), ["title", "rank", "rank_last_week"])
    return C.rank_history_mismatches(traced)


def weekly_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and week: entry rows, distinct titles and loads."""
    return R.weekly_list_sizes(_raw(spark, folder))


def weeks_on_list_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose reported weeks on the list disagree with the loaded weeks."""
    return C.weeks_on_list_drift(traced_entries(_raw(spark, folder), ["row_id", "title", "weeks_on_list"]))


def first_week_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's first week, best rank that week and number of lists."""
    traced = traced_entries(_raw(spark, folder), ["title", "rank"])
    return R.first_week_per_title(traced)


def chart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of a title on a list, counted on the list's own weeks."""
    return H.chart_runs(_raw(spark, folder))


def weekly_chart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and week, titles that are new, returned, climbed, fell or dropped out."""
    return H.weekly_chart_changes(_raw(spark, folder))


def credited_people(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited person, co-authors included, how many titles charted and how well."""
    return credit_people(_raw(spark, folder).entries)


# --- report jobs ------------------------------------------------------------------

def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the star once, then write the four named reports as CSV."""
    warehouse = _warehouse(spark, folder, "reports")
    star = P.build_and_write_star(spark, warehouse.raw(spark), warehouse)
    return P.run_reports(star, warehouse)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the publisher ranking as CSV and return the file's rows as text."""
    path = scratch_folder(spark, "csv") + "/publishers_rank"
    P.csv_export(publishers_rank(spark, folder), path, R.publishers_rank_order())
    return spark.read.options(**P.CSV_OPTIONS, multiLine="true").csv(path)


def elt_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files on top of the given raw tables, model, report and export."""
    warehouse = _warehouse(spark, folder, "elt")
    return P.elt_run(spark, read_landed(spark, folder), warehouse)


# Example ad hoc query: charted entries and distinct books per publisher and list.
PUBLISHER_LISTS_SQL = """
SELECT p.publisher_name, l.display_name, COUNT(*) AS entries, COUNT(DISTINCT f.book_id) AS books
FROM best_sellers_facts f
JOIN publishers_dimension p ON f.publisher_id = p.id
JOIN lists_dimension l ON f.list_id = l.id
GROUP BY p.publisher_name, l.display_name
"""


def adhoc_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run an example caller-supplied SQL text over the registered raw and star tables.

    The tables are registered in a new session sharing this one's Spark
    context, so the caller's own temporary views are left untouched.
    """
    session = spark.newSession()
    raw = _raw(session, folder)
    return P.sql_report(session, PUBLISHER_LISTS_SQL, raw, S.build_star(session, raw))


# Example batch: one query whose column doesn't exist, and one without rows.
QUERY_BATCH = [
    ("publisher_facts", "SELECT publisher_id, COUNT(*) AS facts FROM best_sellers_facts "
                        "WHERE publisher_id IS NOT NULL GROUP BY publisher_id"),
    ("broken", "SELECT no_such_column FROM best_sellers_facts"),
    ("dates_2025", "SELECT * FROM dates_dimension WHERE year = 2025"),
    ("raw_loads", "SELECT DISTINCT load_id FROM snapshots"),
]


def run_query_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run an example batch of named SQL texts; one row per query with its outcome."""
    session = spark.newSession()
    warehouse = _warehouse(session, folder, "query-batch")
    star = P.build_and_write_star(session, warehouse.seed, warehouse)
    return P.run_query_batch(session, QUERY_BATCH, warehouse.seed, star, warehouse)
