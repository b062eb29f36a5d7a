"""Secret scanning that uses ownership counts to distinguish examples from live credentials.

Regular expressions find candidate secrets. For each candidate's hash, distinct repositories and
owners are then counted across the corpus. A value shared by many owners comes from documentation;
one that has a single owner and looks random is probably live. Only hashes are shuffled or stored,
never the secrets themselves, and only built-in Spark functions are used.

Null text is treated as empty, and text is never truncated. All null owners count as one owner, and
an owner's null repositories count as one repository. Duplicate rows get the same findings and do
not increase the owner or repository counts. Rows with a null or duplicate id are treated as
separate documents. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from copydesk.llm import frames
from copydesk.operators.sizing import lookup_join


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost non-overlapping matches of a pattern.

    ``group`` is the capture group that contains the secret. Matches whose secret is shorter than
    ``min_length`` are dropped. Matches of a ``tentative`` detector are reported only if they are
    classified as live across the corpus.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=1,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Documented token prefixes of widely used services.
    Detector(
        "service",
        r"(?:gh[opsu]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|AIza|npm_|hf_)[\w-]{16,}",
        tentative=True,
    ),
    Detector(
        "jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", tentative=True
    ),
    Detector("bearer", r"Bearer\x20([\w.~+/=-]{20,})", group=1, tentative=True),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{8,}+)@", group=1, tentative=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([^-]{32,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
        tentative=True,
    ),
    # A long standalone token that mixes digits with uppercase and lowercase letters.
    Detector(
        "opaque",
        r"(?<![\w.+/=-])(?=[A-Za-z0-9]{24})(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])"
        r"(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]++(?![_+/-]|\.\w)",
        tentative=True,
    ),
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|password|12345678|(.)\1{7}"


@dataclass(frozen=True)
class OwnershipThresholds:
    """A value is an example if it has at least ``example_owners`` owners, or several owners and at
    least ``example_repositories`` repositories. One owner may reuse a live value without limit.
    """

    example_owners: int = 3
    example_repositories: int = 20

    def verdict(self) -> Column:
        """Classify as ``example``, ``weak`` (not random), ``shared`` (few owners) or ``live``."""
        is_shared = col("n_owners") > 1
        is_example = (col("n_owners") >= self.example_owners) | (
            is_shared & (col("n_repositories") >= self.example_repositories)
        )
        return (
            when(is_example, "example")
            .when(~col("looks_random"), "weak")
            .when(is_shared, "shared")
            .otherwise("live")
        )


def scan_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    detectors: Sequence[Detector] = DETECTORS,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then detector order.

    A finding contains its ``kind``, the ``start`` and exclusive ``end`` of the match in code
    points, the ``secret_sha256``, its ``n_repositories`` and ``n_owners``, and a ``verdict``.
    """
    keyed_docs = docs.select(
        frames.document_key(frames.has_unique_ids(docs)),
        "doc_id",
        frames.to_valid_utf8(),
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
    )
    matches = frames.settle(_find_matches(keyed_docs, detectors))
    ownership_stats = frames.settle(_holders(matches.where("is_valid"), thresholds))
    classified = lookup_join(
        _compute_offsets(matches), ownership_stats, "secret_sha256", "n_matches"
    )

    is_tentative = lit([detector.tentative for detector in detectors])[col("detector")]
    kind = lit([detector.kind for detector in detectors])[col("detector")].alias("kind")
    finding = struct(
        kind, "start", "end", "secret_sha256", "n_repositories", "n_owners", "verdict"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    reportable = classified.where(~is_tentative | (col("verdict") == "live"))
    findings_by_key = reportable.groupBy("key").agg(
        sorted_findings["finding"].alias("findings")
    )
    all_docs = keyed_docs.select("key", "doc_id").join(findings_by_key, "key", "left")
    return all_docs.select("doc_id", coalesce("findings", array()).alias("findings"))


def _find_matches(keyed_docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, with its length and the gap since its detector's previous match."""
    matches = flatten(
        array(*(_detect(detector, i) for i, detector in enumerate(detectors)))
    )
    return keyed_docs.select("key", "owner", "repository", inline(matches))


def _detect(detector: Detector, detector_index: int) -> Column:
    pattern = lit(detector.pattern)

    def build_match(segment: Column, match_index: Column) -> Column:
        secret = segment["secret"]
        return struct(
            lit(detector_index).alias("detector"),
            match_index.alias("place"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(secret) >= detector.min_length).alias("is_valid"),
            sha2(secret, 256).alias("secret_sha256"),
            _looks_random(secret).alias("looks_random"),
        )

    segments = arrays_zip(
        split("text", detector.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.group).alias("secret"),
    )
    matches = transform(
        F.filter(segments, lambda x: x["match"].isNotNull()), build_match
    )
    return when(regexp_like("text", pattern), matches).otherwise(array())


def _looks_random(secret: Column) -> Column:
    """Check for multiple character classes, enough distinct characters and no placeholder."""
    n_classes = sum(
        secret.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    n_distinct_chars = size(array_distinct(split(secret, "")))
    return (n_classes >= 2) & (n_distinct_chars >= 7) & ~secret.rlike(_PLACEHOLDER)


def _compute_offsets(matches: DataFrame) -> DataFrame:
    """Compute offsets as a running sum of gap and match lengths per document and detector."""
    deduplicated = matches.drop("owner", "repository", "looks_random").distinct()
    window = Window.partitionBy("key", "detector").orderBy("place")
    with_end = deduplicated.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    return with_end.where("is_valid").withColumn("start", col("end") - col("length"))


def _holders(matches: DataFrame, thresholds: OwnershipThresholds) -> DataFrame:
    """Compute each secret's ownership counts and verdict, in stages to avoid hot keys."""
    secret_cols = ["secret_sha256", "looks_random"]
    total = F.sum("n_matches").alias("n_matches")
    by_repository = matches.groupBy(*secret_cols, "owner", "repository").agg(
        count("*").alias("n_matches")
    )
    by_owner = by_repository.groupBy(*secret_cols, "owner").agg(
        total, count("*").alias("held_in")
    )
    by_secret = by_owner.groupBy(*secret_cols).agg(
        total, F.sum("held_in").alias("n_repositories"), count("*").alias("n_owners")
    )
    return by_secret.withColumn("verdict", thresholds.verdict()).drop("looks_random")
