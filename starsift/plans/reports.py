"""Ten predefined SQL reports over the gold marts. Each sort uses the mart's grain as a deterministic tiebreaker."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from starsift.concurrency import run_concurrently
from starsift.operators.joins import union_all
from starsift.operators.marts import DAILY_GRAIN, MARTS, PRODUCT_GRAIN
from starsift.operators.ordering import number_rows


@dataclass(frozen=True)
class Report:
    """A query (``rows``) over one mart, sorted by ``highest_first`` descending, then ``then_by`` ascending."""

    mart: str
    then_by: tuple[str, ...]
    highest_first: str | None = None
    columns: tuple[str, ...] = ()
    rows: str = "SELECT * FROM {mart}"
    limit: int | None = None

    @property
    def statement(self) -> str:
        """The report's SQL statement, referencing the mart by name."""
        order_by = [f"{self.highest_first} DESC"] if self.highest_first else []
        return (
            f"SELECT {', '.join(self.columns) or '*'} FROM ({self.rows.format(mart=self.mart)})"
            f" ORDER BY {', '.join([*order_by, *self.then_by])}"
            + (f" LIMIT {self.limit}" if self.limit else "")
        )

    def numbered(self, mart: DataFrame) -> DataFrame:
        """Run the report against ``mart`` and add the row number as ``sort_position``."""
        df = mart.sparkSession.sql(self.rows, mart=mart)
        order_by: list[Column | str] = (
            [desc(self.highest_first)] if self.highest_first else []
        )
        order_by += self.then_by
        if self.limit:
            # The unpartitioned window is safe because the limit is applied first.
            position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
            ranked = (
                df.orderBy(*order_by)
                .limit(self.limit)
                .withColumn("sort_position", position)
            )
        else:
            ranked = number_rows(
                df.select(*self._needed(df)), order_by, "sort_position"
            )
        return ranked.select("sort_position", *(self.columns or df.columns))

    def _needed(self, df: DataFrame) -> list[str]:
        required_cols = {
            *(self.columns or df.columns),
            *self.then_by,
            self.highest_first,
        }
        return [name for name in df.columns if name in required_cols]


REPORTS = {
    "report_daily_metrics": Report("daily_review_metrics", then_by=DAILY_GRAIN),
    "report_category_sentiment": Report(
        "category_sentiment_summary",
        highest_first="avg_sentiment_score",
        then_by=("category",),
    ),
    "report_product_summary": Report(
        "product_review_summary", highest_first="total_reviews", then_by=PRODUCT_GRAIN
    ),
    "report_negative_themes": Report(
        "negative_theme_summary",
        highest_first="negative_review_count",
        then_by=("category", "keyword_theme"),
    ),
    "kpi_best_sentiment_categories": Report(
        "category_sentiment_summary",
        columns=("category", "avg_sentiment_score"),
        highest_first="avg_sentiment_score",
        then_by=("category",),
    ),
    "kpi_top_rated_products": Report(
        "product_review_summary",
        columns=("product_id", "product_title", "avg_rating"),
        highest_first="avg_rating",
        then_by=PRODUCT_GRAIN,
        limit=20,
    ),
    "kpi_most_reviewed_products": Report(
        "product_review_summary",
        columns=("product_id", "product_title", "total_reviews"),
        highest_first="total_reviews",
        then_by=PRODUCT_GRAIN,
        limit=20,
    ),
    "kpi_rating_trend": Report(
        "daily_review_metrics",
        columns=("review_date", "avg_rating"),
        then_by=DAILY_GRAIN,
    ),
    "kpi_dominant_negative_themes": Report(
        "negative_theme_summary",
        rows="SELECT category, keyword_theme, sum(negative_review_count) negatives FROM {mart} GROUP BY ALL",
        highest_first="negatives",
        then_by=("category", "keyword_theme"),
    ),
    "kpi_helpful_categories": Report(
        "daily_review_metrics",
        rows="SELECT category, sum(total_helpful_votes) helpful_votes FROM {mart} GROUP BY ALL",
        highest_first="helpful_votes",
        then_by=("category",),
    ),
}


def register_gold(spark: SparkSession, gold_path: str) -> None:
    """Register each of the six gold marts as a temporary view of the same name."""

    def register_view(name: str) -> None:
        spark.read.parquet(f"{gold_path}/{name}").createOrReplaceTempView(name)

    run_concurrently(spark, *(partial(register_view, name) for name in MARTS))


def run_reports(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Run all ten reports against the gold layer at ``gold_path``."""
    register_gold(spark, gold_path)
    return {name: spark.sql(report.statement) for name, report in REPORTS.items()}


def report_digest(reports: dict[str, DataFrame]) -> DataFrame:
    """Return one row per report with its ``row_count`` and the date, product or category of its first row."""
    summaries = []
    for name, df in reports.items():
        report = REPORTS[name]
        key_col = report.then_by[0]
        head = f"min(struct(-{report.highest_first or 0}, {key_col})).{key_col}"
        summaries.append(
            df.selectExpr(
                f"'{name}' report_name",
                "count(*) row_count",
                f"string({head}) first_entry",
            )
        )
    return union_all(summaries)
