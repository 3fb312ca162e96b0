"""Drill-down reports of page, user and device activity by facet, built from a counters DataFrame."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    first,
    inline,
    least,
    lit,
    map_keys,
    map_values,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from clickloom.functions.aggregates import (
    collect_map_if,
    collect_sorted_records_if,
    sum_if,
)
from clickloom.functions.rates import percent_of_max
from clickloom.operators.counters import FAMILIES, case_when, in_families
from clickloom.operators.ordering import top_n
from clickloom.operators.skew import lookup_join, salted_join
from clickloom.storage.workspace import materialize

PAGE_LIMIT = 20
FILTER_ENDPOINT = "/analytics/filter/"


class Drilldown(NamedTuple):
    """Definition of the drill-down report for one dimension."""

    dimension: str
    key: str
    total: str
    facets: tuple[str, ...]

    def family(self, facet: str) -> str:
        return f"{self.dimension}_{facet}"

    @property
    def families(self) -> list[str]:
        return [self.family(facet) for facet in self.facets]


PAGE = Drilldown("page", "page_url", "total_hits", ("events", "devices"))
USER = Drilldown("user", "user_id", "total_events", ("events", "devices", "pages"))
DEVICE = Drilldown("device", "device", "total_events", ("events", "pages"))
DRILLDOWNS = (PAGE, USER, DEVICE)
DRILLDOWN_FAMILIES = [
    family for drilldown in DRILLDOWNS for family in drilldown.families
]

_SCOPES = {
    None: "all",
    **{drilldown.key: drilldown.dimension for drilldown in DRILLDOWNS},
}
_CHARTED_FACETS = {"event_type": "events", "device": "devices"}
BREAKDOWN_FAMILIES = [
    family for family, (_, name) in FAMILIES.items() if name in _CHARTED_FACETS
]


def drilldown_reports(
    counters: DataFrame, drilldown: Drilldown, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Build one nested report for each entity that has counters.

    Event types and devices are maps; pages are an array of the top pages by hits. The page limit is applied before
    aggregation, so a report stays small however many pages its entity has. The total still includes all pages.
    """
    report_counters = counters.filter(in_families(*drilldown.families))
    facet_exprs = {
        facet: collect_map_if(in_families(drilldown.family(facet)))
        for facet in drilldown.facets
    }
    if "pages" in facet_exprs:
        is_page = in_families(drilldown.family("pages"))
        top_pages = top_n(
            report_counters.filter(is_page), [desc("n"), "name"], page_limit, ["entity"]
        )
        report_counters = top_pages.unionByName(
            report_counters.filter(~is_page), allowMissingColumns=True
        )
        facet_exprs["pages"] = collect_sorted_records_if(
            is_page, "rank_no", "name", col("n").alias("count")
        )

    return report_counters.groupBy(col("entity").alias(drilldown.key)).agg(
        zeroifnull(sum_if(in_families(drilldown.family("events")), "n")).alias(
            drilldown.total
        ),
        *(expr.alias(facet) for facet, expr in facet_exprs.items()),
    )


def flatten_reports(reports: DataFrame, drilldown: Drilldown) -> DataFrame:
    """Flatten each nested report to one row per facet and name, ranked within the facet by count, then by name."""

    def build_facet(facet: str) -> Column:
        def build_entry(name: Column, count: Column) -> Column:
            """Build an entry with the count negated, so a single ascending sort gives the display order."""
            return struct((-count).alias("negated"), name.alias("name"))

        if facet == "pages":
            entries = transform(
                facet, lambda page: build_entry(page["name"], page["count"])
            )
        else:
            entries = zip_with(map_keys(facet), map_values(facet), build_entry)
        return struct(lit(facet).alias("facet"), sort_array(entries).alias("lines"))

    facets = reports.select(
        drilldown.key,
        drilldown.total,
        inline(array(*map(build_facet, drilldown.facets))),
    )
    return facets.select("*", posexplode("lines").alias("position", "line")).select(
        drilldown.key,
        "facet",
        "line.name",
        (-col("line.negated")).alias("n"),
        (col("position") + 1).alias("rank_no"),
        drilldown.total,
    )


def ranked_breakdowns(counters: DataFrame) -> DataFrame:
    """Rank the entries of each event type and device breakdown, adding each count's percentage of the largest."""
    family_columns = {family: FAMILIES[family] for family in BREAKDOWN_FAMILIES}
    scopes = {
        family: lit(_SCOPES[entity_col])
        for family, (entity_col, _) in family_columns.items()
    }
    facets = {
        family: lit(_CHARTED_FACETS[name_col])
        for family, (_, name_col) in family_columns.items()
    }
    rank_window = Window.partitionBy("family", "entity").orderBy(desc("n"), "name")
    return counters.filter(in_families(*family_columns)).select(
        case_when(col("family"), scopes).alias("scope"),
        coalesce("entity", lit("")).alias("entity"),
        case_when(col("family"), facets).alias("facet"),
        "name",
        "n",
        row_number().over(rank_window).alias("rank_no"),
        percent_of_max("n", first("n").over(rank_window)).alias("pct_of_max"),
    )


def resolve_lookups(
    calls: DataFrame, counters: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Summarize the response to each logged drill-down call, with status ``found``, ``not_found`` or ``invalid``.

    Each entity is aggregated once, however often it was requested. The join is salted to avoid skew from hot keys.
    """
    facet = substring_index("family", "_", -1)
    is_page = facet == "pages"
    summaries = (
        counters.filter(in_families(*DRILLDOWN_FAMILIES))
        .groupBy("entity", substring_index("family", "_", 1).alias("dimension"))
        .agg(
            zeroifnull(sum_if(facet == "events", "n")).alias("total"),
            count_if(facet == "events").alias("type_count"),
            count_if(facet == "devices").alias("device_count"),
            least(count_if(is_page), lit(page_limit)).alias("page_count"),
            F.min(when(is_page, struct(-col("n"), "name")))["name"].alias("top_page"),
        )
    )
    status = (
        when(col("entity").isNull(), "invalid")
        .when(col("total").isNull(), "not_found")
        .otherwise("found")
    )
    return salted_join(
        _parse_lookup_calls(calls),
        summaries,
        ["dimension", "entity"],
        ["call_id"],
        "left",
    ).select(
        "call_id",
        "dimension",
        status.alias("status"),
        "total",
        "type_count",
        "device_count",
        "page_count",
        "top_page",
    )


def get_lookup_entries(
    calls: DataFrame, counters: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the ranked entries and total for each entity requested in a logged call. Only pages are limited."""
    entity_keys = ["dimension", "entity"]
    order_by = [desc("n"), "name"]
    family_parts = {
        "dimension": substring_index("family", "_", 1),
        "facet": substring_index("family", "_", -1),
    }
    entries = (
        counters.filter(in_families(*DRILLDOWN_FAMILIES))
        .withColumns(family_parts)
        .select(*entity_keys, "facet", "name", "n")
    )
    matched = materialize(
        lookup_join(
            entries,
            materialize(_parse_lookup_calls(calls).select(entity_keys).distinct()),
            entity_keys,
            ["name"],
        )
    )
    is_page = col("facet") == "pages"
    rank_no = row_number().over(
        Window.partitionBy(*entity_keys, "facet").orderBy(*order_by)
    )
    top_pages = top_n(matched.filter(is_page), order_by, page_limit, entity_keys)
    total = zeroifnull(
        sum_if(col("facet") == "events", "n").over(Window.partitionBy(entity_keys))
    )
    return (
        matched.filter(~is_page)
        .withColumn("rank_no", rank_no)
        .unionByName(top_pages)
        .withColumn("total", total)
    )


def _parse_lookup_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(
        col("endpoint").isin([FILTER_ENDPOINT + d.dimension for d in DRILLDOWNS])
    ).select(
        "call_id",
        substring_index("endpoint", "/", -1).alias("dimension"),
        col("lookup_value").alias("entity"),
    )
