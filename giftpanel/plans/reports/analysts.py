"""Concurrent ad-hoc SQL queries over the published tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.plans.curated import build_curated_tables, read_published_tables
from giftpanel.plans.refresh.publishing import publish_tables
from giftpanel.register import AS_OF
from giftpanel.runtime.session import run_concurrently
from giftpanel.runtime.workspace import materialise, resolve_project_dir
from giftpanel.schemas import TEXT, create_empty_df, build_schema
from giftpanel.sources.inputs import Inputs

# Default queries, keyed by analyst desk, used when the job is given no statements.
STANDARD_QUERIES = {
    "party desk": """
        SELECT recipient_party,
               sum(monetary_amount) FILTER (WHERE year = :as_of_year - 2) AS year_before_last,
               sum(monetary_amount) FILTER (WHERE year = :as_of_year - 1) AS last_year
        FROM contributions
        WHERE year IN (:as_of_year - 2, :as_of_year - 1)
        GROUP BY ALL
    """,
    "district desk": """
        SELECT electoral_district, count(DISTINCT recipient_party) AS n_parties, sum(monetary_amount) AS amount
        FROM contributions
        WHERE year = :as_of_year AND electoral_district <> ''
        GROUP BY ALL
    """,
    "regional desk": """
        WITH money AS (
            SELECT year, contributor_province_code AS province_code, sum(monetary_amount) AS amount
            FROM contributions GROUP BY ALL
        ), people AS (
            SELECT year, province_code, max(population) AS population FROM population GROUP BY ALL
        )
        SELECT year, province_code, amount, population
        FROM money JOIN people USING (year, province_code)
    """,
}


class AnalystSession:
    """A per-analyst Spark session with the published ``contributions`` and ``population`` tables as temp views.

    Sessions share the cluster but have isolated views and settings. Each reads a snapshot taken when the
    session was opened or last refreshed, so results stay consistent while a weekly update is being published.
    """

    def __init__(self, spark: SparkSession, project_dir: str, as_of: date = AS_OF):
        self._session = spark.newSession()
        self._project_dir = project_dir
        self._as_of = as_of
        self.refresh()

    def refresh(self) -> None:
        """Point the temp views at the latest published tables."""
        for table_name, df in read_published_tables(
            self._session, self._project_dir
        ).items():
            df.createOrReplaceTempView(table_name)

    def query(self, statement: str, **parameters: object) -> DataFrame:
        """Run a query, binding ``:as_of_year`` and any other named parameters as values.

        Non-query statements (``DROP``, ``INSERT``, ``SET``) raise ``ParseException`` before execution.
        This only guards against accidents; read access is controlled by storage permissions.
        """
        # Only queries parse inside parentheses, so wrapping rejects all other statements.
        query = f"({statement.rstrip().rstrip(';')}\n)"
        return self._session.sql(
            query, args={"as_of_year": self._as_of.year} | parameters
        )


def run_analyst_queries(
    spark: SparkSession, project_dir: str, statements: Mapping[str, str], as_of: date
) -> DataFrame:
    """Run the analysts' statements concurrently, and return all result rows as JSON.

    Each analyst has a separate scheduler pool, so under fair scheduling a long query does not block the others.
    """

    def run_query(analyst: str, statement: str) -> DataFrame:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", analyst)
        result = AnalystSession(spark, project_dir, as_of).query(statement)
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return materialise(
            result.select(F.lit(analyst).alias("analyst"), row_json.alias("answer"))
        )

    results = run_concurrently(
        spark, *(partial(run_query, *item) for item in statements.items())
    )
    # A union inherits the session of its first DataFrame, so start with an empty one from the caller's session.
    return reduce(
        DataFrame.unionByName,
        results,
        create_empty_df(spark, build_schema(analyst=TEXT, answer=TEXT)),
    )


def analyst_sql(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    as_of: date = AS_OF,
    statements: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish both tables and run the analysts' SQL queries concurrently, each in its own session."""
    resolved_dir = resolve_project_dir(spark, project_dir)
    publish_tables(
        spark, resolved_dir, build_curated_tables(Inputs(spark, data_dir)), as_of
    )
    return run_analyst_queries(
        spark, resolved_dir, statements or STANDARD_QUERIES, as_of
    )
