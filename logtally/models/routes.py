"""Learn route templates, such as ``/news/sport/{year}/{slug}.html``, from request paths.

A path's ``outline`` replaces each segment with its type and extension. Paths with the same outline
and site section are compared position by position. Rules are inferred only from paths with a
successful response (status below 400), so probes and mistyped URLs do not affect the templates.

Each segment is classified by pattern. A *name* of one or two words, like ``login`` or ``about-us``,
stays literal unless its position has too many distinct names to be static routes. Any other
segment becomes a parameter once its position has a few distinct values of the same type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.urls import extract_site_section, extract_url_path
from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.joins import lookup_join
from logtally.operators.ranking import count_hits, roll_up_hits, top_rows
from logtally.sources.scratch import materialize

# Regex for each segment type, in order of precedence.
SEGMENT_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "id": r"\d++",
    "hash": r"(?=[a-fA-F-]*+\d)[0-9a-fA-F-]{12,}+",
    "slug": r"[^/{][^/]*?",
}
_SEGMENT_END_PATTERN = r"(?=(?:\.[A-Za-z][A-Za-z0-9]{0,4})?(?:/|\z))"
_YEAR_PATTERN = r"^(?:19|20)\d\d(?:\.|\z)"
_NAME_PATTERN = r"^\p{L}++(?:[-_]\p{L}++)?+(?:\.\w++)*+\z"

_MIN_SECTION_PATHS = 3
_MIN_DISTINCT_NUMBERS = 3

# Template for paths that have no successful response and match no learned route.
UNMATCHED = "(unmatched)"

_PATH_GROUP_KEYS = ["section", "outline"]
_POSITION_KEYS = [*_PATH_GROUP_KEYS, "place"]


def learn_routes(
    requests: DataFrame, min_distinct_slugs: int = 10, min_distinct_names: int = 100
) -> DataFrame:
    """Return ``hits`` and ``template`` per distinct ``path`` (endpoint without query string)."""
    paths = requests.groupBy(_path_col()).agg(
        F.count("*").alias("hits"), F.expr("any(status < 400) AS answered")
    )
    paths = materialize(_with_path_structure(add_optimizer_barrier(paths)), "paths")
    rules = _infer_parameter_rules(
        paths.filter("answered"), min_distinct_slugs, min_distinct_names
    )

    def apply_rule(segment: Column, rule: Column) -> Column:
        placeholder = F.when(segment.rlike(_NAME_PATTERN), rule["for_names"]).otherwise(
            rule["for_others"]
        )
        return F.coalesce(placeholder, segment)

    template = F.array_join(F.zip_with(F.split("path", "/"), "rules", apply_rule), "/")
    templated_paths = lookup_join(paths, rules, _PATH_GROUP_KEYS, "left").withColumn(
        "template", template
    )
    known_templates = (
        templated_paths.filter("answered")
        .select("template", F.lit(True).alias("known"))
        .distinct()
    )
    return lookup_join(
        templated_paths, known_templates, ["template"], "left"
    ).selectExpr("path", "hits", f"if(known, template, '{UNMATCHED}') AS template")


def build_route_catalogue(requests: DataFrame) -> DataFrame:
    """Return the distinct path count, total hits and most requested path per ``template``."""
    return (
        learn_routes(requests)
        .groupBy("template")
        .agg(
            F.count("*").alias("paths"),
            F.sum("hits").alias("hits"),
            F.expr("max(struct(hits, path)).path AS example"),
        )
    )


def get_top_routes(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` templates, including ties, with hit and distinct path counts."""
    routes = learn_routes(requests).drop("hits")
    daily_hits = count_hits(requests, "date", _path_col()).join(routes, "path")
    return top_rows(
        roll_up_hits(daily_hits, ["date", "template"], "paths"), ["date"], k
    )


def _path_col() -> Column:
    return extract_url_path(F.col("endpoint")).alias("path")


def _with_path_structure(paths: DataFrame) -> DataFrame:
    """Add ``outline`` and ``section`` (empty if the top folder has too few successful paths)."""
    outline = F.col("path")
    for segment_type, pattern in SEGMENT_PATTERNS.items():
        outline = F.regexp_replace(
            outline, f"/{pattern}{_SEGMENT_END_PATTERN}", f"/{{{segment_type}}}"
        )
    paths_with_folder = paths.withColumn("folder", extract_site_section(F.col("path")))
    folder_counts = paths_with_folder.groupBy("folder").agg(
        F.count_if("answered").alias("paths")
    )
    section = F.when(F.col("paths") >= _MIN_SECTION_PATHS, F.col("folder")).otherwise(
        ""
    )
    return lookup_join(paths_with_folder, folder_counts, ["folder"]).select(
        "path", "hits", "answered", section.alias("section"), outline.alias("outline")
    )


def _infer_parameter_rules(
    paths: DataFrame, min_distinct_slugs: int, min_distinct_names: int
) -> DataFrame:
    """Infer the parameter placeholders, if any, for each path group and segment position."""
    segments = paths.selectExpr(
        *_PATH_GROUP_KEYS, "posexplode(split(path, '/')) AS (place, segment)"
    )
    is_name = F.col("segment").rlike(_NAME_PATTERN)
    position_stats = (
        segments.distinct()
        .groupBy(_POSITION_KEYS)
        .agg(
            F.count_if(is_name).alias("names"),
            F.count_if(~is_name).alias("others"),
            F.every(F.col("segment").rlike(_YEAR_PATTERN)).alias("only_years"),
        )
    )
    segment_type = F.expr("split_part(outline, '/', place + 1)")
    min_distinct = F.when(
        segment_type.startswith("{slug}"), min_distinct_slugs
    ).otherwise(_MIN_DISTINCT_NUMBERS)
    year_placeholder = F.replace(segment_type, F.lit("{id}"), F.lit("{year}"))
    placeholder = F.when(F.col("only_years"), year_placeholder).otherwise(segment_type)
    rule = F.struct(
        "place",
        F.when(F.col("names") >= min_distinct_names, placeholder).alias("for_names"),
        F.when(F.col("others") >= min_distinct, placeholder).alias("for_others"),
    )
    return position_stats.groupBy(_PATH_GROUP_KEYS).agg(
        F.sort_array(F.collect_list(rule)).alias("rules")
    )
