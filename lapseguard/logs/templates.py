"""Mine log templates from word frequencies and detect runs with anomalous transitions.

Lines are grouped by their first word. Words that are frequent within a group are constants and the
rest are variables, as in Vaarandi's LogCluster. The resulting patterns (`form`) are merged if they
differ in a single span of words. Words and patterns stay in DataFrames, and the minimum support of
a template is an absolute line count, so rare failures are found regardless of log size.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.logs.lines import LINE_KEY, with_nearest_values
from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import lookup_join, with_match_flag
from lapseguard.sources.readers import Location
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

WILDCARD = "<*>"
RARE_TEMPLATE = "<rare form>"
END = "<end of run>"

# A word containing one of these characters is always a variable, regardless of its frequency.
_VARIABLE_CHAR_PATTERN = "[0-9@]"
_ADJACENT_WILDCARDS_PATTERN = f"{re.escape(WILDCARD)}(?: {re.escape(WILDCARD)})++"


def log_template_discovery(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run_marker: str = "STARTED",
    max_probability: float = 0.01,
    min_lines: int = 3,
) -> DataFrame:
    """Discover log templates and report runs that contain a low-probability transition.

    A `template` row gives a template, its number of `lines` and an `example`. An `unusual_run` row
    gives a run, which begins at `run_marker`, and its least likely transition: from the `template`
    at `line_no` to the `next_template`. Both row types are also written to the findings store.

    A template requires at least `min_lines` lines. Rarer lines are counted together, but each is
    represented by its own masked text in transitions.
    """
    workspace = Workspace(spark, source, output)
    non_blank_lines = workspace.table("log_lines").filter(F.col("line").rlike(r"\S"))
    lines = with_templates(
        materialize(non_blank_lines.select(*LINE_KEY, "line").distinct()), min_lines
    )
    example = F.min_by("line", F.xxhash64("line")).alias("example")
    runs = least_likely_transitions(
        lines.withColumn("template", _template_or_masked_line()), run_marker
    )
    findings = workspace.findings.store(
        {
            "log_templates": lines.groupBy("template").agg(
                F.count("*").alias("lines"), example
            ),
            "unusual_runs": runs.filter(F.col("probability") <= max_probability),
        }
    )
    findings_by_kind = {
        "template": findings["log_templates"],
        "unusual_run": findings["unusual_runs"],
    }
    return union_all(
        df.select(F.lit(kind).alias("finding"), "*")
        for kind, df in findings_by_kind.items()
    )


def with_templates(
    lines: DataFrame, min_lines: int, min_fraction: float = 0.2
) -> DataFrame:
    """Add each non-blank `line`'s `template`, or `RARE_TEMPLATE` if support is below `min_lines`.

    A word is constant if it occurs in at least `min_fraction` of the lines with the same first
    word. Lines with no other constant word are outliers and are clustered again in a second pass.
    """
    tokenized = lines.withColumn("words", _masked_words()).withColumn(
        "head", _first_word(F.col("words"))
    )
    first_pass = materialize(
        _with_forms(tokenized, min_lines, min_fraction).drop("words")
    )
    outliers = first_pass.filter("is_stray").select(
        *lines.columns, "head", _masked_words().alias("words")
    )
    second_pass = _with_forms(outliers, min_lines, min_fraction)
    clustered = union_all([first_pass.filter(~F.col("is_stray")), second_pass])
    form_counts = materialize(clustered.groupBy("form").count())
    merged = merge_forms(form_counts.select("form"))
    support = (
        merged.join(form_counts, "form")
        .groupBy("template")
        .agg(F.sum("count").alias("support"))
    )
    frequent = lookup_join(
        merged, support.filter(F.col("support") >= min_lines), ["template"], "left_semi"
    )
    labelled = lookup_join(clustered, materialize(frequent), ["form"]).fillna(
        {"template": RARE_TEMPLATE}
    )
    return labelled.select(*lines.columns, "template")


def merge_forms(forms: DataFrame, min_variants: int = 3) -> DataFrame:
    """Map each distinct `form` to a `template` by merging similar patterns.

    A span of words becomes a wildcard if at least `min_variants` templates differ only there, or if
    another already has a wildcard there. Each template selects its most specific candidate merge,
    which is applied if it still has enough support after selection. This repeats until convergence.
    """

    def filter_by_support(df: DataFrame) -> DataFrame:
        with_counts = lookup_join(df, df.groupBy("general").count(), ["general"])
        return with_counts.filter(
            F.col("exists") | (F.col("count") >= min_variants)
        ).drop("count")

    merged = forms.withColumn("template", F.col("form"))
    while True:
        templates = merged.select("template").distinct()
        candidates = _generalisations(templates)
        candidates = materialize(
            with_match_flag(
                candidates, templates.toDF("general"), ["general"], "exists"
            )
        )
        most_specific = F.max(F.struct(F.length("general"), "general", "exists")).alias(
            "pick"
        )
        best_candidates = (
            filter_by_support(candidates).groupBy("template").agg(most_specific)
        )
        updates = materialize(
            filter_by_support(
                best_candidates.select("template", "pick.general", "pick.exists")
            )
        )
        if updates.isEmpty():
            return merged
        template = F.coalesce("general", "template").alias("template")
        merged = materialize(
            lookup_join(merged, updates, ["template"]).select("form", template)
        )


def _masked_words() -> Column:
    """Split the line into words, replacing those containing a digit or `@` with a wildcard."""
    words = F.array_remove(F.split("line", " "), "")
    return F.transform(
        words,
        lambda word: F.when(word.rlike(_VARIABLE_CHAR_PATTERN), WILDCARD).otherwise(
            word
        ),
    )


def _first_word(words: Column) -> Column:
    return F.coalesce(F.get(F.array_remove(words, WILDCARD), 0), F.lit(WILDCARD))


def _join_words(words: Column) -> Column:
    return F.regexp_replace(
        F.array_join(words, " "), _ADJACENT_WILDCARDS_PATTERN, WILDCARD
    )


def _template_or_masked_line() -> Column:
    return F.when(
        F.col("template") == RARE_TEMPLATE, _join_words(_masked_words())
    ).otherwise(F.col("template"))


def _with_forms(tokenized: DataFrame, min_lines: int, min_fraction: float) -> DataFrame:
    """Add each line's pattern (`form`) and outlier flag (`is_stray`).

    A group's constant words fit in one row: their count is at most the group's mean line length
    divided by `min_fraction`.
    """
    line_words = tokenized.select(
        "head", F.explode(F.array_distinct("words")).alias("word")
    )
    word_counts = (
        line_words.filter(F.col("word") != WILDCARD).groupBy("head", "word").count()
    )
    group_sizes = tokenized.groupBy("head").agg(F.count("*").alias("group_lines"))
    group_constants = (
        lookup_join(
            word_counts.filter(F.col("count") >= min_lines),
            group_sizes,
            ["head"],
            "inner",
        )
        .filter(F.col("count") >= F.col("group_lines") * min_fraction)
        .groupBy("head")
        .agg(F.collect_list("word").alias("fixed"))
    )
    # Leave lines unchanged if their group is too small to distinguish constants from variables.
    constants = F.coalesce("fixed", "words")
    form_words = F.transform(
        "words",
        lambda word: F.when(F.array_contains(constants, word), word).otherwise(
            WILDCARD
        ),
    )
    remaining_words = F.array_except("words", F.array("head", F.lit(WILDCARD)))
    is_outlier = (F.size(remaining_words) > 0) & ~F.arrays_overlap(
        remaining_words, constants
    )
    return lookup_join(tokenized, group_constants, ["head"]).select(
        *tokenized.columns,
        _join_words(form_words).alias("form"),
        is_outlier.alias("is_stray"),
    )


def _generalisations(templates: DataFrame) -> DataFrame:
    """Generate `general` candidates by replacing one span of each `template` with a wildcard.

    The first word is never replaced. Templates can differ only in spans with a branch point at both
    ends, where templates sharing a prefix or suffix diverge. Restricting candidates to these avoids
    enumerating every span of a long line.
    """
    words = F.split("template", " ")
    position = F.col("at")
    contexts = F.array(
        F.slice(words, 1, position), F.slice(words, position + 2, F.size(words))
    )
    word_contexts = (
        templates.select("template", F.posexplode(words).alias("at", "word"))
        .filter(position > 0)
        .select("*", F.posexplode(contexts).alias("side", "context"))
        .withColumn("context", F.xxhash64(words[0], "side", "context"))
    )
    branch_flags = word_contexts.groupBy("context").agg(
        (F.min("word") != F.max("word")).alias("is_fork")
    )
    endpoints = lookup_join(
        word_contexts, branch_flags.filter("is_fork"), ["context"], "left_semi"
    ).groupBy("template")
    endpoints = (
        endpoints.pivot("side", [0, 1])
        .agg(F.collect_list(position))
        .toDF("template", "first", "last")
    )
    first, last = F.col("first"), F.col("last")
    span = F.slice(words, first + 1, F.greatest(last - first + 1, F.lit(0)))
    masked = F.concat(
        F.slice(words, 1, first),
        F.array(F.lit(WILDCARD)),
        F.slice(words, last + 2, F.size(words)),
    )
    return (
        endpoints.withColumn("first", F.explode(first))
        .withColumn("last", F.explode(last))
        .filter((first <= last) & ~F.array_contains(span, WILDCARD))
        .select("template", _join_words(masked).alias("general"))
        .distinct()
    )


def least_likely_transitions(lines: DataFrame, run_marker: str) -> DataFrame:
    """Return each run's least likely transition between templates, with its `probability`."""
    is_start = F.col("line").startswith(run_marker)
    with_run_starts = lines.select(
        *LINE_KEY, "template", F.when(is_start, F.col("line_no")).alias("start")
    )
    run_start = F.col("start")
    template_or_end = F.when(run_start.isNull(), F.col("template")).otherwise(END)
    transitions = materialize(
        with_nearest_values(
            with_run_starts,
            before={"run": run_start},
            after={"next_template": template_or_end},
        )
        .withColumn("start_line", F.coalesce(run_start, "run"))
        .filter(F.col("start_line").isNotNull())
        .fillna({"next_template": END})
    )
    transition_key = ["template", "next_template"]
    totals = transitions.groupBy("template").agg(F.count("*").alias("total"))
    counts = lookup_join(
        transitions.groupBy(transition_key).count(), totals, ["template"]
    )
    probabilities = counts.select(
        *transition_key, (F.col("count") / F.col("total")).alias("probability")
    )
    return (
        lookup_join(transitions, probabilities, transition_key, "inner")
        .groupBy("log_file", "start_line")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("probability", "line_no", *transition_key)).alias("rarest"),
        )
        .select("log_file", "start_line", "lines", "rarest.*")
    )
