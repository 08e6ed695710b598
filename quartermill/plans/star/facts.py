"""The star schema's fact tables, each materialised once from the reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quartermill.concurrency import run_concurrently
from quartermill.model import PROVINCE_KEY, TERRITORY_KEY
from quartermill.operators.forecast import project_scenarios, summarise_trends
from quartermill.operators.panel import with_sector_metrics
from quartermill.plans.facts.catalog import fact_schema
from quartermill.plans.facts.measures import with_calendar, with_rate_changes
from quartermill.plans.outlook.trends import rate_models
from quartermill.sources.reports import Reports


def _with_date_columns(df: DataFrame) -> DataFrame:
    return with_calendar(df.withColumnRenamed("quarter_start", "date"))


def settle_facts(
    reports: Reports, store: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Build the eight fact tables, pass each to ``store`` and return the results by table name.

    Each conforms to its declared schema. The forecasts are fitted to the stored labour fact table.
    """

    def store_all(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
        results = run_concurrently(
            reports.spark, lambda name: store_with_derived(name, facts[name]), facts
        )
        return {name: df for tables in results for name, df in tables.items()}

    def store_with_derived(name: str, df: DataFrame) -> dict[str, DataFrame]:
        stored_facts = {name: store(name, df.to(fact_schema(name, TERRITORY_KEY)))}
        if name != "fact_labour_status":
            return stored_facts
        models = rate_models(
            stored_facts[name].withColumnRenamed("date", "quarter_start")
        )
        forecasts = {
            "fact_projections": project_scenarios(models, PROVINCE_KEY),
            "fact_trend_summary": summarise_trends(models, PROVINCE_KEY),
        }
        return stored_facts | store_all(forecasts)

    facts = {
        "fact_labour_status": with_rate_changes(
            _with_date_columns(reports.labour()), PROVINCE_KEY
        ),
        "fact_industry_employment": _with_date_columns(reports.industry()),
        "fact_youth_national": _with_date_columns(reports.youth()),
        "fact_gender_unemployment": _with_date_columns(reports.gender_rates()),
        "fact_neet_by_province": _with_date_columns(reports.neet()),
        "fact_national_sector_totals": with_sector_metrics(
            _with_date_columns(reports.sector_totals()),
            TERRITORY_KEY,
            "employed_thousands",
            "date",
        ),
    }
    return store_all(facts)
