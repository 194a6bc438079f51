"""Finding credentials in text, and telling live ones from examples by who holds them. Runs no Python on executors.

Patterns propose candidates. Each candidate's value is hashed, and the hashes are counted over the whole corpus by
distinct repositories and owners. A value that many unrelated owners hold was copied from documentation; one that
looks random and stays with a single owner is probably real. Only texts with a candidate are stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfline.llm.columns import all_columns, null_to_empty, unique_column_name
from shelfline.llm.sieve import DEFAULT_MAX_WORDS, BitmapFilter
from shelfline.operators.frames import salted_join
from shelfline.sources.storage import materialized


@dataclass(frozen=True)
class Detector:
    """A pattern whose `group` is the secret value, which ends the match and has at least `min_length` characters.

    Matches are taken leftmost and without overlap. Those of a `base` detector are always reported. The others cast
    a wider net, and are reported only if the value looks random and is no example. If every match holds one of a
    few strings, listing them as `keywords` spares most texts the pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False
    keywords: Sequence[str] = ()

    def occurs_in(self, text: Column) -> Column:
        """Whether the pattern matches anywhere."""
        return reduce(
            or_, map(text.contains, self.keywords), lit(not self.keywords)
        ) & text.rlike(self.pattern)


# Assignments to a telling name, cloud access key ids and long hex strings; then the published token formats of
# common services, web tokens, passwords in URLs and long runs of base64.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        base=True,
        keywords=[":", "="],
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", base=True, keywords=["AKIA"]),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
        keywords=["_", "-", "AIza"],
    ),
    Detector(
        "jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", keywords=["eyJ"]
    ),
    Detector(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=8,
        keywords=["://"],
    ),
    Detector(
        "encoded",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z0-9+]{32})[A-Za-z+]*+[0-9][A-Za-z0-9+]*+={0,2}",
    ),
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|12345678"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say who holds a text, and the spread from which a value is an example.

    Repositories are counted within their owner. All null owners are one owner, and likewise for repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def _extract_candidates(
    suspects: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """One row per match with its span, the hash of its value and whether that looks random."""

    def matches(number: int, detector: Detector) -> Column:
        pattern = lit(detector.pattern)
        parts = arrays_zip(
            transform(split("text", detector.pattern), lambda gap: length(gap)).alias(
                "gap"
            ),
            regexp_extract_all("text", pattern, 0).alias("match"),
            regexp_extract_all("text", pattern, detector.group).alias("value"),
        )
        rule = {
            "detector": number,
            "kind": detector.kind,
            "min_length": detector.min_length,
            "base": detector.base,
        }
        return struct(
            *[lit(value).alias(name) for name, value in rule.items()],
            parts.alias("parts")
        )

    value = col("value")
    variety = size(array_distinct(split(value, "")))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.rlike("[a-z][A-Z]")
    # Gaps and matches take turns, so a match ends at the sum of their lengths so far.
    so_far = Window.partitionBy("row", "detector").orderBy("pos")
    return (
        suspects.select(
            "row",
            inline(array(*[matches(*numbered) for numbered in enumerate(detectors)])),
        )
        .select("row", "detector", "kind", "min_length", "base", posexplode("parts"))
        .select("*", "col.*")
        .filter(value.isNotNull())
        .withColumns(
            {
                "step": col("gap") + length("match"),
                "length": length(value),
                "match_length": length("match"),
                "value_hash": sha2(value, 256),
                "random": mixed & (variety >= 6) & ~value.rlike(_PLACEHOLDER_PATTERN),
            }
        )
        .withColumn("end", F.sum("step").over(so_far))
        .withColumns(
            {
                "start": col("end") - col("length"),
                "match_start": col("end") - col("match_length"),
            }
        )
        .filter(col("length") >= col("min_length"))
        .select(
            "row",
            "detector",
            "kind",
            "base",
            "start",
            "end",
            "match_start",
            "value_hash",
            "random",
        )
    )


def _findings(
    suspects: DataFrame, detectors: Sequence[Detector], ownership: OwnershipConfig
) -> DataFrame:
    """The ordered `findings` of each suspect `row` that has any."""
    candidates = materialized(
        _extract_candidates(suspects, detectors).join(suspects.drop("text"), "row")
    )
    spread = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    copied = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(copied, "example")
        .when(~col("random"), "weak")
        .when(col("owners") == 1, "live")
    )
    finding = struct(
        "start",
        "detector",
        "end",
        "kind",
        "base",
        "verdict",
        "owners",
        "repositories",
        "value_hash",
        "match_start",
    )
    return (
        salted_join(candidates, spread, ["value_hash"], salt_by="row")
        .withColumn("verdict", verdict.otherwise("shared"))
        .filter(col("base") | col("verdict").isin("live", "shared"))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    text: str = "text",
    output: str = "findings",
    sieve_words: int = DEFAULT_MAX_WORDS,
) -> DataFrame:
    """Add the list `findings`, ordered by `start` and then by `detector`, the position in `detectors`.

    A finding has the value's `start` and `end` (code points from 0, end exclusive), its `kind`, `base`, `value_hash`,
    the `owners` and `repositories` that hold it, and a `verdict`: `example` if widely copied, else `weak` if it does
    not look random, else `live` with one owner and `shared` with more. The whole match, which for an assignment
    includes the name, runs from `match_start` to `end`.

    Every row stays, whatever its id. A null or empty text has no findings, and repeats do not widen a value's spread.
    The texts that hold candidates are stored in the shared folder, which must be guarded like the corpus itself.
    A sieve of them, of at most `sieve_words`, spares the others a second search. An empty table gives an empty one.
    """
    suspicious = reduce(
        or_, [detector.occurs_in(null_to_empty(text)) for detector in detectors]
    )
    row = unique_column_name(documents, "_row")
    # Storing the rows fixes their numbers, even if tasks run again.
    suspects = materialized(
        documents.filter(suspicious).withColumn(row, monotonically_increasing_id())
    )
    holdings = suspects.select(row, text, ownership.owner, ownership.repository)
    findings = _findings(
        holdings.toDF("row", "text", "owner", "repository"), detectors, ownership
    ).toDF(row, output)
    nothing = array().cast(findings.schema[output].dataType)
    found = (
        suspects.drop(output)
        .join(findings, row, "left")
        .withColumn(output, coalesce(output, nothing))
    )
    digest = xxhash64(null_to_empty(text))
    clean = BitmapFilter(suspects, digest, sieve_words).filter(
        documents, digest, lambda passes: ~passes | ~suspicious
    )
    return clean.withColumn(output, nothing).unionByName(found.drop(row))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with one mask for each run of touching or overlapping spans, in time linear in its length."""

    def between(known: Column) -> Column:
        # With starts and ends sorted apart, text is uncovered exactly from the n-th end to the following start.
        gaps = zip_with(
            array_prepend(known["ends"], lit(0).cast("long")),
            array_append(known["starts"], size(known["characters"]).cast("long")),
            lambda begin, stop: struct(
                begin.alias("begin"), (stop - begin).alias("length")
            ),
        )
        gaps = F.filter(
            gaps,
            lambda gap, at: (gap["length"] > 0)
            | (at == 0)
            | (at == size(known["ends"])),
        )
        pieces = transform(
            gaps,
            lambda gap: F.slice(known["characters"], gap["begin"] + 1, gap["length"]),
        )
        return array_join(transform(pieces, lambda piece: array_join(piece, "")), mask)

    parts = struct(
        split(text, "").alias("characters"),
        spans["start"].alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    # Passing the parts through a one-element array computes them once, not once per gap.
    return when(size(spans) > 0, transform(array(parts), between)[0]).otherwise(text)


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """The same rows and columns, with every finding but the examples replaced by `mask`. A null text stays null."""
    findings = unique_column_name(documents, "_findings")
    spans = F.filter(findings, lambda finding: finding["verdict"] != "example")
    scanned = scan_secrets(documents, ownership, detectors, text, findings)
    return scanned.withColumn(text, _mask_spans(col(text), spans, mask)).select(
        *all_columns(documents)
    )
