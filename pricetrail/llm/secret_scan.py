"""Incrementally scan every version of every file for secrets, deduplicating by content.

Each text is identified by its SHA-256 hash, its *blob*. A ledger records the findings for each
scanned (blob, rule version) pair. A run scans only the pairs missing from the ledger, then joins
the findings back to all rows with that blob. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricetrail.llm.frames import let, prepare_for_skew_join, text_or_empty
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import checkpointed
from pricetrail.sources.storage import Location, new_version, read_parquet

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string>>"
_LEDGER_SCHEMA = f"blob binary, rule_version string, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters. A span always covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition does."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*+)",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """Scan results for each blob, persisted in a folder across runs.

    A run is committed only once its receipt file exists, so an interrupted run is safe to retry.
    Concurrent writers are not supported. The ledger stores offsets, never the secrets themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per scanned ``blob`` and ``rule_version``, with any ``spans`` found."""
        committed_runs = [
            name
            for name in (self._folder / "receipts").names()
            if not name.startswith(".")
        ]
        return read_parquet(
            self._spark,
            _LEDGER_SCHEMA,
            (self._folder / "runs" / run_id for run_id in committed_runs),
        )

    def scan(
        self, versions: DataFrame, keys: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Update the ledger and return each row's ``keys`` and ``secrets``.

        ``keys`` are the columns that locate a text, such as path and revision; nulls and duplicates
        are allowed. ``secrets`` is a sorted array of (start, end, kind), with 0-based, end-exclusive
        code point offsets. It is empty for a null or empty text. Other columns are ignored.
        """
        locations = self._update(versions, keys, text)
        secrets = coalesce("secrets", array().cast(_SPANS_TYPE)).alias("secrets")
        return locations.join(
            prepare_for_skew_join(self._findings()), "blob", "left"
        ).select("place.*", secrets)

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        text: str = "text",
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

        Overlapping or adjacent spans share one mask. Null texts and texts without secrets are unchanged.
        """
        self._update(versions, keys, text)
        temp_col = "_" + max(versions.columns, key=len)
        merged_spans = Lookup.of(_stretches(self._findings())).for_join()
        span_lookup = merged_spans.toDF(f"{temp_col}_blob", temp_col)
        joined = versions.join(
            span_lookup, _content_hash(text) == col(f"{temp_col}_blob"), "left"
        )
        masked = coalesce(_mask_spans(col(text), col(temp_col), mask), col(text))
        return joined.withColumn(text, masked).drop(*span_lookup.columns)

    def _current(self) -> DataFrame:
        return self.entries().where(
            col("rule_version").isin([rule.version for rule in self.rules])
        )

    def _findings(self) -> DataFrame:
        by_blob = self._current().where(size("spans") > 0).groupBy("blob")
        return by_blob.agg(sort_array(flatten(collect_set("spans"))).alias("secrets"))

    def _update(self, versions: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Update the ledger and return each row's key struct (``place``) and ``blob``."""
        texts = versions.select(
            struct(*keys).alias("place"), text_or_empty(text).alias("text")
        )
        texts = texts.withColumn("blob", _content_hash("text"))
        locations = checkpointed(texts.drop("text"))
        self._record(locations, texts)
        return locations

    def _record(self, locations: DataFrame, texts: DataFrame) -> None:
        """Scan new (blob, rule) pairs, using one location per blob, and commit the results."""
        location_hash = xxhash64("place")
        scanned_rules = (
            self._current()
            .groupBy("blob")
            .agg(collect_set("rule_version").alias("seen"))
        )
        active_rules = lit([rule.version for rule in self.rules])
        missing_rules = coalesce(
            array_except(active_rules, "seen"), active_rules
        ).alias("unseen")
        blobs = locations.groupBy("blob").agg(F.min(location_hash).alias("holder"))
        scan_status = blobs.join(scanned_rules, "blob", "left").select(
            "blob", "holder", missing_rules
        )
        needs_scan = transform(
            active_rules, lambda version: array_contains("unseen", version)
        ).alias("due")
        pending = Lookup.of(
            scan_status.where(size("unseen") > 0).select("blob", "holder", needs_scan)
        )
        if pending.is_empty:
            return
        results = [
            when(
                col("due")[i],
                struct(lit(rule.version).alias("rule_version"), _find_matches(rule)),
            )
            for i, rule in enumerate(self.rules)
        ]
        pending_texts = texts.withColumn("holder", location_hash).join(
            pending.for_join(), ["blob", "holder"]
        )
        scanned = pending_texts.select(
            "blob", array_compact(array(*results)).alias("results")
        )
        run_id = new_version()
        entries = _resolve_span_offsets(
            checkpointed(scanned.distinct()).select("blob", inline("results"))
        )
        entries.write.parquet(str(self._folder / "runs" / run_id))
        (self._folder / "receipts" / run_id).create_text(
            json.dumps(list(map(astuple, self.rules)))
        )


def _content_hash(text: str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's preceding ``gap``, ``width``, and minimum-length flag (``counts``)."""
    text, pattern = col("text"), lit(rule.pattern)

    def measure_matches(full_matches: Column) -> Column:
        captures = (
            regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(full_matches))
        measurements = arrays_zip(
            transform(gaps, length).alias("gap"),
            transform(full_matches, length).alias("width"),
            transform(
                captures, lambda capture: length(capture) >= rule.min_length
            ).alias("counts"),
        )
        return when(size(full_matches) > 0, measurements)

    matches = let(regexp_extract_all(text, pattern, 0), measure_matches)
    return matches.cast("array<struct<gap:int,width:int,counts:boolean>>").alias(
        "matches"
    )


def _resolve_span_offsets(scanned: DataFrame) -> DataFrame:
    """Build ledger entries, deriving span offsets from a running sum of gap and match lengths."""
    key_cols = ["blob", "rule_version"]
    matches = scanned.select(*key_cols, posexplode("matches").alias("nth", "found"))
    running_window = Window.partitionBy(*key_cols).orderBy("nth")
    matches = matches.withColumn(
        "end", F.sum(expr("found.gap + found.width")).over(running_window)
    )
    kind = regexp_replace("rule_version", "@[0-9a-f]+$", "")
    span = struct(col("end") - col("found.width"), "end", kind)
    spans = sort_array(collect_list(when(col("found.counts"), span)))
    unmatched = scanned.where("matches IS NULL").select(
        *key_cols, array().cast(_SPANS_TYPE)
    )
    return (
        matches.groupBy(*key_cols)
        .agg(spans.cast(_SPANS_TYPE).alias("spans"))
        .union(unmatched)
    )


def _stretches(findings: DataFrame) -> DataFrame:
    """Merge each blob's overlapping or adjacent spans into sorted, disjoint intervals."""
    span_window = Window.partitionBy("blob").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.select("blob", inline("secrets")).withColumn(
        "reach", previous_max_end
    )
    spans = spans.withColumn(
        "stretch", count_if(col("start") > col("reach")).over(span_window)
    )
    bounds = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "bounds"
    )
    merged = spans.groupBy("blob", "stretch").agg(bounds)
    return merged.groupBy("blob").agg(
        sort_array(collect_list("bounds")).alias("stretches")
    )


def _mask_spans(text: Column, merged_spans: Column, mask: str) -> Column:
    starts = concat(array(lit(0)), merged_spans["end"])
    ends = concat(merged_spans["start"], array(length(text)))
    unmasked_parts = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(unmasked_parts, mask)
