"""Information-theoretic PII sanitisation (Sánchez and Batet, 2016), using only DataFrame functions.

The protected entities are e-mail addresses, IP addresses, card numbers and phone numbers. Masking them is not enough
if a co-occurring term, such as a name, can re-identify the masked entity. The information that a term t reveals about
an entity e is their pointwise mutual information in the corpus. *Disclosure* expresses this as a fraction of the
entity's information content,

    PMI(e; t) / IC(e) = 1 + log P(e | t) / -log P(e),

which is 0 for a term that is independent of the entity and 1 for one that never occurs without it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.bloom import BloomFilter
from barcast.llm.documents import document_key, text_or_empty
from barcast.llm.spans import (
    paged_substring_sql,
    let_sql,
    regex_spans_sql,
    replace_spans_sql,
    paged_text_sql,
)
from barcast.operators.joins import is_broadcastable, lookup_join
from barcast.workspace import checkpoint_df

TERM_KIND = "term"

_WORD_CHAR_CLASS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_WORD_CHAR_CLASS}]++"

_DIGITS_SQL = "regexp_replace(span.value, '[^0-9]', '')"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_TERMS_SQL = "transform(split(reverse(digits), ''), (d, n) -> if(n % 2 = 0, int(d), 2 * int(d) - if(d > '4', 9, 0)))"
_CARD_CHECK_SQL = f"length(digits) BETWEEN 13 AND 19 AND aggregate({_LUHN_TERMS_SQL}, 0, (total, d) -> total + d) % 10 = 0"

# Regex and validation predicate per entity kind. The possessive quantifiers and lookbehinds do not affect what matches;
# they prevent quadratic run time and stack overflows on very long runs of letters or digits.
ENTITY_KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        rf"span.value RLIKE r'^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$'",
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", let_sql("digits", _DIGITS_SQL, _CARD_CHECK_SQL)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_SQL}) BETWEEN 9 AND 15"),
}

# The text with entities masked by spaces, which preserves term offsets.
_MASKED_TEXT_SQL = replace_spans_sql("text", "entities", "repeat(' ', width)")
_DISTINCT_TERMS_SQL = f"array_distinct(regexp_extract_all(lower({_MASKED_TEXT_SQL}), r'{_TERM_PATTERN}', 0))"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding when a term discloses an entity.

    A term and an entity co-occur if they appear in the same text, at any distance. A term is generalised when its
    disclosure reaches ``generalise_at`` and removed when it reaches ``remove_at``. In documents with PII, one text is
    sufficient evidence; other documents require ``min_support`` distinct texts and as many independent mentions.
    Mentions are independent if their contexts differ within ``setting_chars`` characters of the entity.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_support: int = 3
    setting_chars: int = 16


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``, the PII and disclosive terms found in each full text, and the ``sanitised`` text.

    A span has ``start`` and ``end`` in code points, a ``kind`` and a ``replacement``. Spans are ordered by kind as
    in ``ENTITY_KINDS``, terms last, and then by start; entities of different kinds may overlap. Entities are replaced
    with tags such as ``[EMAIL]``. A generalised term is replaced with its ``broader`` term from ``taxonomy`` (columns
    ``term`` and ``broader``), falling back to ``[NUMBER]`` or ``[WORD]``. See ``find_disclosive_terms`` for the
    documents in which a term is replaced.

    Null text has no spans and stays null. Duplicate rows count as separate documents and get identical results, and
    ids may be null. Existing ``spans`` and ``sanitised`` columns are overwritten; other columns pass through.
    """
    annotated = _with_entities(docs.drop("spans", "sanitised"))
    terms = checkpoint_df(
        _with_replacements(find_disclosive_terms(docs, policy), policy, taxonomy)
    )
    hits = checkpoint_df(_find_term_occurrences(annotated, terms))
    hits_by_doc = hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("place", "replacement"))).alias("hits")
    )
    joined = annotated.join(
        F.broadcast(hits_by_doc) if is_broadcastable(hits) else hits_by_doc,
        "key",
        "left",
    )

    entity_spans = f"transform(entities, e -> {_span_struct_sql('e', 'e.kind', "concat('[', upper(e.kind), ']')")})"
    term_spans = f"transform(hits, hit -> {_span_struct_sql('words[hit.place]', repr(TERM_KIND), 'hit.replacement')})"
    term_spans = let_sql(
        "rest",
        _MASKED_TEXT_SQL,
        let_sql("words", regex_spans_sql("rest", _TERM_PATTERN), term_spans),
    )
    spans = f"concat({entity_spans}, if(hits IS NULL, array(), {term_spans})) AS spans"
    sanitised = f"if(document.text IS NULL, NULL, {replace_spans_sql('text', 'spans', 'span.replacement')}) AS sanitised"
    return joined.selectExpr("document", "text", spans).selectExpr(
        "document.*", "spans", sanitised
    )


def find_disclosive_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lower-cased ``term`` whose maximum ``disclosure`` of any entity reaches the policy's threshold.

    ``everywhere`` is true if the term has enough independent mentions and reaches the threshold on those alone; such
    terms are replaced in all documents. Other terms are supported only by a few texts or by duplicates of one passage,
    and are replaced only in documents with PII.
    """
    annotated = _with_entities(docs)
    doc_count = docs.count()

    def compute_disclosure(*count_cols: str) -> Column:
        """Compute disclosure using the minimum of ``entity_rows`` and ``count_cols`` as the co-occurrence count."""
        cooccurrences = F.least("entity_rows", *count_cols)
        return 1 + F.try_divide(
            F.log(cooccurrences / F.col("term_rows")),
            F.log(doc_count / F.col("entity_rows")),
        )

    texts = checkpoint_df(_aggregate_pii_texts(annotated, policy))
    # Co-occurrences cannot exceed the entity's row count or the term's PII row count, so this prunes no qualifying pair.
    is_candidate = compute_disclosure("personal_rows") >= policy.generalise_at
    # Both sides grow with the corpus. The merge hint stops Spark from broadcasting a side whose size it underestimates.
    candidates = (
        _explode_terms(texts, annotated)
        .join(_explode_entities(texts, policy).hint("merge"), "content")
        .filter(is_candidate)
    )
    candidates = candidates.selectExpr(
        "*", "posexplode_outer(settings) AS (mention, setting)"
    )
    is_first_mention = F.zeroifnull("mention") == 0
    pair_counts = candidates.groupBy("entity", "term", "entity_rows", "term_rows").agg(
        F.sum(F.when(is_first_mention, F.col("copies"))).alias("rows"),
        F.count_if(is_first_mention).alias("contents"),
        F.count_distinct("setting").alias("settings"),
    )

    has_min_support = F.least("contents", "settings") >= policy.min_support
    is_global = has_min_support & (
        compute_disclosure("rows", "settings") >= policy.generalise_at
    )
    pairs_by_term = pair_counts.filter(
        compute_disclosure("rows") >= policy.generalise_at
    ).groupBy("term")
    return pairs_by_term.agg(
        F.max(compute_disclosure("rows")).alias("disclosure"),
        F.max(is_global).alias("everywhere"),
    )


def _span_struct_sql(span: str, kind: str, replacement: str) -> str:
    return f"named_struct('start', {span}.start, 'end', {span}.end, 'kind', {kind}, 'replacement', {replacement})"


def _with_entities(docs: DataFrame) -> DataFrame:
    def extract_entities_sql(kind: str) -> str:
        pattern, predicate = ENTITY_KINDS[kind]
        entity = f"named_struct('start', span.start, 'end', span.end, 'kind', '{kind}', 'value', span.value)"
        return f"transform(filter({regex_spans_sql('text', pattern)}, span -> {predicate}), span -> {entity})"

    emails = f"if(contains(text, '@'), {extract_entities_sql('email')}, array())"
    numbers = f"if(text RLIKE '[0-9]', concat({extract_entities_sql('ip')}, {extract_entities_sql('card')}, {extract_entities_sql('phone')}), array())"
    texts = docs.select(
        document_key(), F.struct("*").alias("document"), text_or_empty()
    )
    # The explode stops Spark from inlining the regex search into every filter and projection that uses its result.
    return texts.selectExpr(
        "*", f"explode(array(concat({emails}, {numbers}))) AS entities"
    )


def _aggregate_pii_texts(annotated: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per distinct text with PII: its row count (``copies``), ``mentions`` and distinct ``terms``."""
    context_chars = policy.setting_chars
    normalised_value = "if(e.kind IN ('card', 'phone'), regexp_replace(e.value, '[^0-9]', ''), lower(e.value))"
    context = paged_substring_sql("e.start", f"e.end - e.start + {2 * context_chars}")
    mention = f"named_struct('entity', xxhash64(e.kind, {normalised_value}), 'setting', xxhash64({context}))"
    # Pad both ends so that the context window stays in bounds.
    padded = (
        f"concat(space({context_chars}), {_MASKED_TEXT_SQL}, space({context_chars}))"
    )
    mentions = paged_text_sql(padded, f"transform(entities, e -> {mention})")
    pii_by_content = annotated.filter("size(entities) > 0").groupBy("key.content")
    texts = pii_by_content.agg(
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("text", "entities")],
    )
    return texts.selectExpr(
        "content",
        "copies",
        f"{mentions} AS mentions",
        f"{_DISTINCT_TERMS_SQL} AS terms",
    )


def _explode_terms(texts: DataFrame, annotated: DataFrame) -> DataFrame:
    """Return one row per text and term, with the term's document frequency overall and among documents with PII."""
    terms = texts.select("content", F.explode("terms").alias("term"))
    words = annotated.selectExpr(
        "size(entities) > 0 AS personal", f"explode({_DISTINCT_TERMS_SQL}) AS term"
    )
    words = BloomFilter.of(
        checkpoint_df(terms.select("term").distinct()), "term"
    ).possible_hits(words, "term")
    counts = words.groupBy("term").agg(
        F.count("*").alias("term_rows"), F.count_if("personal").alias("personal_rows")
    )
    return lookup_join(terms, counts, ["term"], ["content"])


def _explode_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per text and entity, with its document frequency and its contexts (``settings``) in that text.

    Below ``min_support``, contexts have no effect and entities that occur in the same texts score identically. They
    are merged into one entity without contexts, so a long address list is joined to its terms once instead of once
    per address.
    """
    mentions = texts.select("content", "copies", F.inline("mentions"))
    text_entities = mentions.groupBy("content", "copies", "entity").agg(
        F.collect_set("setting").alias("settings")
    )
    counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("entity_rows"),
        (F.count("*") >= policy.min_support).alias("supported"),
        F.bit_xor("content").alias("text_set"),
    )
    text_entities = lookup_join(text_entities, counts, ["entity"], ["content"])
    merge_exprs = [
        "if(supported, entity, text_set) AS entity",
        "if(supported, settings, NULL) AS settings",
    ]
    return text_entities.selectExpr(
        "content", "copies", "entity_rows", *merge_exprs
    ).distinct()


def _with_replacements(
    terms: DataFrame, policy: DisclosurePolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalised = F.when(F.col("term").rlike(r"^\p{N}+$"), "[NUMBER]").otherwise(
        "[WORD]"
    )
    if taxonomy is not None:
        terms = checkpoint_df(terms)
        candidates = taxonomy.select(
            F.lower("term").alias("term"), "broader", F.lower("broader").alias("offer")
        )
        candidates = candidates.join(terms.select("term"), "term", "left_semi")
        non_disclosive = candidates.join(
            terms.select(F.col("term").alias("offer")), "offer", "left_anti"
        )
        terms = terms.join(
            non_disclosive.groupBy("term").agg(F.min("broader").alias("broader")),
            "term",
            "left",
        )
        generalised = F.coalesce("broader", generalised)
    replacement = F.when(F.col("disclosure") >= policy.remove_at, "").otherwise(
        generalised
    )
    return terms.select("term", "everywhere", replacement.alias("replacement"))


def _find_term_occurrences(annotated: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the document key, word position and replacement for each term occurrence to redact."""
    annotated = annotated.withColumn("personal", F.size("entities") > 0)
    if terms.filter("everywhere").isEmpty():
        annotated = annotated.filter("personal")
    words = f"posexplode(regexp_extract_all({_MASKED_TEXT_SQL}, r'{_TERM_PATTERN}', 0)) AS (place, word)"
    words = annotated.selectExpr("key", "personal", words).selectExpr(
        "key", "personal", "place", "lower(word) AS term"
    )
    hits = lookup_join(
        BloomFilter.of(terms, "term").possible_hits(words, "term"),
        terms,
        ["term"],
        ["key", "place"],
    )
    return hits.filter("personal OR everywhere").select("key", "place", "replacement")
