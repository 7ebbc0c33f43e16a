"""Personal data, and the words that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. A word
in the same text can reveal an entity even where that is hidden. How strongly is estimated
from the whole corpus: the share of the entity's information that the word carries,

    disclosure = 1 - log(n(word) / n(word, entity)) / log(N / n(entity)),

where n counts distinct texts, so that copies of one text are no evidence. It is 1 for a word that only ever occurs with the
entity. Words above a threshold are generalised, and those above a second one removed. What
several addresses share, such as a mail domain, is protected like an entity of its own. All steps
are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import stored

_LOCAL = "A-Za-z0-9._%+-"
# The lookbehinds keep a search from starting again inside a run that it has read; \G allows a
# match right behind the last one. Possessive repeats never need to step back.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Stands before the pattern of a word and keeps it from matching the name in a placeholder.
PLACEHOLDER = rf"(?!(?<=\[)(?:{'|'.join(PATTERNS).upper()})\])"
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.99
LEAST_TEXTS = 3
# Words of one or two letters are too common to give anyone away, and hiding them spoils a text.
TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]{2,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def part(i):
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + part(i))
    return total % 10 == 0


def is_personal(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is personal data; others are left alone."""
    n = F.length(_digits(value))
    parts = F.split(value, r"\.")
    small = F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
        parts, lambda p: F.coalesce(F.substring(p, -3, 3).cast("int"), F.lit(0)) <= 255)
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", n.between(13, 19) & _luhn(value))
            .when(kind == "phone", n.between(9, 15)))


def _may_hold(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match of ``kind`` passes."""
    if kind in ("email", "phone"):
        return F.contains(text, F.lit({"email": "@", "phone": "+"}[kind]))
    return text.rlike({"ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]"}[kind])


def matches(text: Column, pattern: Column | str) -> Column:
    """``array<struct<gap, value>>``: each match, and what stands before it."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    rows = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    return F.slice(rows, F.lit(1), F.size(values))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, key, kind, start, end, value)``: the personal data of every whole text.

    Places count code points, the end exclusive. Matches of one kind never overlap. ``key`` is
    a hash of the text. Documents without matches have one row with a null kind, and null
    texts are empty ones. ``row`` tells documents apart whose ids are equal or null.
    """
    text = F.col("text")

    def found(kind):
        return F.when(_may_hold(text, kind), F.transform(matches(text, PATTERNS[kind]), lambda m, i:
            F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"),
                     m["value"].alias("value"))))

    nothing = F.array().cast("array<struct<kind:string,i:int,gap:int,value:string>>")
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("row", "id", F.xxhash64("text").alias("key"), F.explode_outer(F.concat(
                *[F.coalesce(found(kind), nothing) for kind in PATTERNS])).alias("m"))
            .select("row", "id", "key", "m.*"))
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("row", "kind").orderBy("i"))
    placed = rows.withColumn("end", end.cast("int"))
    personal = F.coalesce(is_personal(F.col("kind"), F.col("value")), F.lit(False))
    return placed.select("row", "id", "key", *[F.when(personal, c).alias(name) for name, c in (
        ("kind", F.col("kind")), ("start", F.col("end") - F.length("value")), ("end", F.col("end")),
        ("value", F.col("value")))])


def _protected(kind: Column, value: Column) -> Column:
    """An entity and the part that it shares with others: a domain, a network or a first number."""
    digits = _digits(value)
    shared = (F.when(kind == "email", F.lower(F.substring_index(value, "@", -1)))
              .when(kind == "ip", F.substring_index(value, ".", 2))
              .when(kind == "card", F.substring(digits, 1, 6))
              .when(kind == "phone", F.substring(digits, 1, 5)))
    return F.array(F.xxhash64(kind, value), F.xxhash64(kind, F.lit("of"), shared))


def revealing_terms(docs: DataFrame, entities: DataFrame, text_col: str = "text",
                    least: float = GENERALISE_FROM,
                    least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``(term, disclosure)`` for lower-case words that reveal an entity.

    A word must stand outside of addresses in at least ``least_texts`` texts with the same entity.
    Counts cover every distinct text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def terms(text):
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))

    # Words that a text only has inside of addresses; no other entity has letters.
    inside = F.when(_may_hold(F.col("text"), "email"), F.array_except(
        terms("text"), terms(F.regexp_replace("text", PATTERNS["email"], " ")))).otherwise(
        F.array().cast("array<string>"))
    held = stored(docs.select(F.xxhash64(text).alias("key"), text.alias("text"))
                  .select("key", F.array_join(terms("text"), " ").alias("terms"),
                          F.array_join(inside, " ").alias("inside"))
                  .dropDuplicates(["key"])  # as strings, they are half as long as the texts
                  .select("key", *[F.split(c, " ").alias(c) for c in ("terms", "inside")]),
                  "terms-of-texts")
    mentions = stored(entities.where("kind IS NOT NULL").select(
        "key", F.explode(_protected(F.col("kind"), F.col("value"))).alias("entity")).distinct(),
        "mentions")
    often = mentions.groupBy("entity").agg(F.count("*").alias("of_entity")).where(
        F.col("of_entity") >= least_texts)
    # As a table its size is known, so the words of all texts stay where they are if it is small.
    frequent = stored(mentions.join(often, "entity"), "frequent-mentions")
    apart = F.count_if(~F.array_contains("inside", F.col("term")))
    beside = (frequent.join(held, "key")
              .select("entity", "of_entity", "inside", F.explode("terms").alias("term"))
              .groupBy("entity", "of_entity", "term")
              .agg(F.count("*").alias("together"), apart.alias("apart"))
              .where(F.col("apart") >= least_texts))
    overall = held.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("overall"))
    everything = held.agg(F.count("*").alias("documents"))
    spare = F.log(F.greatest(F.col("overall") / F.col("together"), F.lit(1.0)))
    share = 1 - spare / F.log(F.greatest(F.col("documents") / F.col("of_entity"), F.lit(1.001)))
    return (beside.join(overall, "term").join(F.broadcast(everything))  # one row
            .groupBy("term").agg(F.max(share).alias("disclosure"))
            .where(F.col("disclosure") >= least))


def term_hits(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``(id, terms, removed)``: the revealing terms that each document holds, as patterns.

    ``terms`` matches all of them and ``removed`` those to be removed; it matches nothing if
    there are none.
    """
    held = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(TERM), F.lit(0)))

    def pattern(found):
        return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(found), "|"),
                        F.lit(r")(?![\p{L}\p{N}])"))

    worst = F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term")))
    return (docs.select(F.col(id_col).alias("id"), F.explode(held).alias("term"))
            .join(terms, "term").where("id IS NOT NULL").groupBy("id")
            .agg(pattern(F.collect_set("term")).alias("terms"),
                 F.when(F.size(worst) > 0, pattern(worst)).otherwise(F.lit("(?!)")).alias("removed")))


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans, terms)`` per document: personal data, and words that reveal it.

    Both are arrays of ``(order, start, end, kind)``, sorted. ``order`` is the place of the
    kind in ``PATTERNS``, after which come terms. Ids must be unique for terms; a null id has
    none.
    """
    entities = stored(find_entities(docs, id_col, text_col), "entities")
    terms = stored(revealing_terms(docs, entities, text_col), "revealing-terms")
    hits = stored(term_hits(docs, terms, id_col, text_col), "term-hits")
    order = F.create_map(*[F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS))) for x in pair])
    span = F.struct(order[F.col("kind")].alias("order"), "start", "end", "kind")
    base = entities.groupBy("row", "id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    told = (texts.join(hits, "id").dropDuplicates(["id"])
            .select("id", F.posexplode(matches(F.col("text"), F.col("terms"))).alias("i", "m")))
    end = F.sum(F.length("m.gap") + F.length("m.value")).over(Window.partitionBy("id").orderBy("i"))
    told = told.select("id", F.length("m.value").alias("n"), end.cast("int").alias("end")).groupBy(
        "id").agg(F.sort_array(F.collect_list(F.struct(
            F.lit(len(PATTERNS)).alias("order"), (F.col("end") - F.col("n")).alias("start"), "end",
            F.lit("term").alias("kind")))).alias("terms"))
    none = F.array().cast("array<struct<order:int,start:int,`end`:int,kind:string>>")
    return base.join(told, "id", "left").select(
        F.col("id").alias(id_col), "spans", F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words taken out of ``text_col``.

    An entity becomes the name of its kind, such as ``[EMAIL]``. A revealing word outside of
    entities becomes ``[TERM]`` or goes. Entities go first, as one that lost a word would not be
    found. Null texts stay null; all other columns stay as they are.
    """
    entities = stored(find_entities(docs, id_col, text_col), "entities")
    terms = stored(revealing_terms(docs, entities, text_col), "revealing-terms")
    hits = stored(term_hits(docs, terms, id_col, text_col), "term-hits").toDF(
        "__id", "__terms", "__removed")
    text = F.col(text_col)
    out = docs.join(hits, docs[id_col] == F.col("__id"), "left")
    for kind, pattern in PATTERNS.items():
        hidden = F.array_join(F.transform(matches(text, pattern), lambda m: F.concat(
            m["gap"], F.when(is_personal(F.lit(kind), m["value"]), F.lit(f"[{kind.upper()}]"))
            .otherwise(m["value"]))), "")
        rest = F.element_at(F.split(text, pattern, -1), -1)
        out = out.withColumn(text_col, F.when(_may_hold(text, kind), F.concat(hidden, rest))
                             .otherwise(text))
    removed, general = (F.concat(F.lit(PLACEHOLDER), F.col(c)) for c in ("__removed", "__terms"))
    told = F.regexp_replace(F.regexp_replace(text, removed, F.lit("")), general, F.lit("[TERM]"))
    out = out.withColumn(text_col, F.when(F.col("__id").isNull(), text).otherwise(told))
    return out.select(*docs.columns)
