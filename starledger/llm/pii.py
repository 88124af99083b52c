"""PII redaction for direct identifiers and the terms that could re-identify them.

Every email address, IP address, card number and phone number is a protected entity, as is every
name on a configured list. Redacting these is not enough if a co-occurring nickname or street name
identifies the same person elsewhere. Following Sánchez and Batet ("C-sanitized: a privacy model for
document redaction and sanitization", JASIST 2016), the disclosure risk of term t for entity e is

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e),

which is 1 if t occurs only with e. The probabilities are relative document frequencies. Terms at or
above a threshold are generalised or redacted in every document that contains them.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.spans import find_spans, empty_spans, replace_spans
from starledger.llm.texts import select_id_and_text, let, text_hash
from starledger.operators.joins import lookup, split_by_bitmap_filter
from starledger.sources.scratch import materialize

# Direct identifier patterns. Possessive quantifiers and anchored starts are used where they do not
# affect matches, so very long words or numbers take linear time and cannot overflow the stack.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Tie-break order for spans with the same start offset.
KINDS = (*PATTERNS, "name", "term")
REDACTION_MARKER = "[REDACTED]"

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


@dataclass(frozen=True)
class RedactionPolicy:
    """Names to protect and thresholds for flagging a term as disclosing an entity.

    A term and an entity co-occur if they appear in the same document, at any distance. They must
    co-occur in at least `min_contexts` distinct texts; otherwise every rare word in a single
    document, however often duplicated, would appear to disclose its entities. `broader_terms` maps
    a lower-case term to a more general replacement, which is used unless it is also flagged.
    """

    max_disclosure: float = 0.95
    min_contexts: int = 3
    names: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII in `docs` (`doc_id`, `text`), including rows with null or duplicate ids.

    Returns `doc_id`, `spans` (`kind`, `start`, `end`) and `sanitised_text`. Spans use end-exclusive
    code point offsets and are sorted by start, then kind. Each entity is replaced with a
    placeholder for its kind, such as `[EMAIL]`. Overlapping spans of different kinds are replaced
    together, using the first span's replacement.
    """
    keyed_docs = select_id_and_text(docs).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    disclosing_terms = materialize(
        _with_replacements(find_disclosing_terms(docs, policy), policy), "risky"
    )
    occurrences = materialize(
        _find_term_occurrences(keyed_docs, disclosing_terms), "occurrences"
    )
    matches = lookup(occurrences, disclosing_terms, ["term"], spread_by="key")
    entries = F.collect_set(F.struct("term", "replacement"))
    replacements = matches.groupBy("key").agg(
        F.map_from_entries(entries).alias("replacements")
    )

    def add_term_spans(entities: Column) -> Column:
        spans = F.concat(
            entities, _find_term_spans(F.col("text"), F.col("replacements"), entities)
        )
        return F.array_sort(spans)

    replacements = materialize(replacements, "risky-rows")
    candidates, unmatched = split_by_bitmap_filter(keyed_docs, replacements, ["key"])
    joined = candidates.join(replacements, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    annotated = joined.withColumn(
        "marks", let(_find_entity_spans(F.col("text"), policy), add_term_spans)
    )
    output_spans = F.transform(
        "marks",
        lambda span: F.struct(
            *(span[key].alias(key) for key in ("kind", "start", "end"))
        ),
    )
    redacted = replace_spans(F.col("text"), F.col("marks"))
    return annotated.select(
        "doc_id", output_spans.alias("spans"), redacted.alias("sanitised_text")
    )


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lower-case `term` at or above the risk threshold, with its maximum `disclosure`.

    Every row counts towards document frequencies, including duplicates, but `min_contexts` counts
    only distinct texts. Words inside an entity span are not treated as terms.
    """
    num_docs = F.lit(docs.count())
    text = F.col("text")
    keyed_docs = select_id_and_text(docs, text_hash().alias("key"))
    mentions = materialize(
        _find_frequent_entity_mentions(keyed_docs, policy), "supported-mentions"
    )
    masked_text = _remove_entities(text, policy)
    candidate_docs, _ = split_by_bitmap_filter(keyed_docs, mentions, ["key"])
    doc_terms = candidate_docs.select(
        "key", F.explode(_distinct_terms(masked_text)).alias("term")
    )
    doc_terms = materialize(doc_terms.distinct(), "held-terms")

    occurrences = _find_term_occurrences(
        keyed_docs.withColumn("text", masked_text), doc_terms
    )
    term_counts = occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    term_counts = materialize(term_counts, "term-counts")
    pairs = lookup(doc_terms, term_counts, ["term"], spread_by="key").join(
        mentions, "key"
    )

    # Prune terms too frequent to reach the threshold even if present in all the entity's documents.
    information_content = F.log(num_docs / F.col("with_entity"))
    max_term_count = F.col("with_entity") * F.exp(
        information_content * (1 - policy.max_disclosure)
    )
    cooccurrences = (
        pairs.filter(F.col("with_term") <= F.ceil(max_term_count))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("contexts"))
        .filter(F.col("contexts") >= policy.min_contexts)
    )
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    max_risk = F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    scored = cooccurrences.groupBy("term").agg(max_risk)
    return scored.filter(F.col("disclosure") >= policy.max_disclosure)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.length(digits).between(12, 19) & (checksum % 10 == 0)


def _label_spans(
    spans: Column, kind: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Add the kind and replacement to each span, with struct fields in sort-key order."""
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            span["value"].alias("value"),
            get_replacement(span["value"]).alias("replacement"),
        ),
    )


def _find_entity_spans(text: Column, policy: RedactionPolicy) -> Column:
    def match_kind(
        kind: str, prefilter: Column, is_valid: Callable[[Column], Column]
    ) -> Column:
        matches = F.when(prefilter, find_spans(text, F.lit(PATTERNS[kind]))).otherwise(
            empty_spans()
        )
        valid = F.filter(matches, lambda span: is_valid(span["value"]))
        return _label_spans(valid, kind, lambda _: F.lit(f"[{kind.upper()}]"))

    def find_identifiers(has_digit: Column) -> Column:
        return F.concat(
            match_kind("email", text.contains("@"), lambda _: F.lit(True)),
            match_kind(
                "ip", has_digit, lambda ip: ip.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
            ),
            match_kind(
                "card", has_digit, lambda card: let(_extract_digits(card), _passes_luhn)
            ),
            match_kind(
                "phone",
                has_digit,
                lambda phone: F.length(_extract_digits(phone)).between(9, 15),
            ),
        )

    spans = let(text.rlike("[0-9]"), find_identifiers)
    sorted_names = sorted(filter(None, policy.names), key=len, reverse=True)
    if not sorted_names:
        return spans
    name_spans = find_spans(
        text, _whole_word_pattern(F.lit("|".join(map(re.escape, sorted_names))))
    )
    return F.concat(spans, _label_spans(name_spans, "name", lambda _: F.lit("[NAME]")))


def _find_term_spans(text: Column, replacements: Column, entities: Column) -> Column:
    """Find spans matching the keys of `replacements`, excluding those inside an entity span."""

    def is_outside_entities(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return ~F.exists(
            entities, lambda other: (other["start"] <= start) & (end <= other["end"])
        )

    def get_replacement(value: Column) -> Column:
        return F.coalesce(
            F.try_element_at(replacements, F.lower(value)), F.lit(REDACTION_MARKER)
        )

    matches = find_spans(
        text, _whole_word_pattern(F.array_join(F.map_keys(replacements), "|"))
    )
    spans = F.when(F.isnull(replacements), empty_spans()).otherwise(
        F.filter(matches, is_outside_entities)
    )
    return _label_spans(spans, "term", get_replacement)


def _whole_word_pattern(alternation: Column) -> Column:
    return F.concat(
        F.lit(f"(?iu)(?<![{_TERM_CHARS}])(?:"),
        alternation,
        F.lit(f")(?![{_TERM_CHARS}])"),
    )


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"[{_TERM_CHARS}]+"), 0)
    )


def _remove_entities(text: Column, policy: RedactionPolicy) -> Column:
    masked_spans = F.transform(
        _find_entity_spans(text, policy),
        lambda span: span.withField("replacement", F.lit(" ")),
    )
    return let(F.array_sort(masked_spans), lambda spans: replace_spans(text, spans))


def _find_frequent_entity_mentions(
    docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per text `key` and `entity`, for entities in at least `min_contexts` texts.

    `copies` counts the rows with that text, and `with_entity` the rows containing the entity.
    """

    def hash_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        normalised = F.when(is_number, _extract_digits(span["value"])).otherwise(
            F.lower(span["value"])
        )
        return F.xxhash64(span["kind"], normalised)

    hashes = F.array_distinct(
        F.transform(_find_entity_spans(F.col("text"), policy), hash_entity)
    )
    mentions = docs.select("key", F.explode(hashes).alias("entity"))
    mentions = mentions.groupBy("key", "entity").agg(F.count("*").alias("copies"))
    mentions = materialize(mentions, "mentions")
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), F.count("*").alias("contexts")
    )
    frequent_entities = entity_counts.filter(
        F.col("contexts") >= policy.min_contexts
    ).drop("contexts")
    return lookup(mentions, frequent_entities, ["entity"], spread_by="key")


def _find_term_occurrences(docs: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Return each row's distinct (`key`, `term`) pairs in `target_terms`, plus false positives."""
    terms = docs.select("key", F.explode(_distinct_terms(F.col("text"))).alias("term"))
    candidates, _ = split_by_bitmap_filter(terms, target_terms, ["term"])
    return candidates


def _with_replacements(terms: DataFrame, policy: RedactionPolicy) -> DataFrame:
    if not policy.broader_terms:
        return terms.select("term", F.lit(REDACTION_MARKER).alias("replacement"))
    taxonomy = F.from_json(
        F.lit(json.dumps(dict(policy.broader_terms))), "map<string,string>"
    )
    candidates = terms.select(
        "term", F.try_element_at(taxonomy, "term").alias("broader")
    )
    disclosing_terms = terms.select(F.col("term").alias("telling"))
    # A term with no broader term matches itself in the self-join, so it is also redacted.
    join_key = F.lower(F.nvl("broader", "term"))
    joined = candidates.join(disclosing_terms, join_key == F.col("telling"), "left")
    replacement = F.when(F.isnull("telling"), F.col("broader"))
    return joined.select(
        "term", F.coalesce(replacement, F.lit(REDACTION_MARKER)).alias("replacement")
    )
