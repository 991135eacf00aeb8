"""Finds and removes personal data, and the words that would still give it away.

Addresses and numbers follow fixed patterns. A word that the corpus nearly always
shows beside one of them reveals it even after it is gone: its pointwise mutual
information with the entity comes close to all the information that the entity
carries. Such words are found from co-occurrence over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.spans import blanked, labelled, with_matches
from paysentry.llm.storage import broadcast_if_small, looked_up, stored

#: What is looked for. Possessive repeats keep the search linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: What words consist of: letters, the marks that some scripts write vowels with, and digits.
LETTER = r"[\p{L}\p{M}\p{N}]"
WORD = LETTER + "+"
#: Code points on either side of an entity in which words count as beside it.
REACH = 80
#: Groups that texts are dealt out to, to see early which words are in many texts.
SLOTS = 256


def with_entities(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns ``KINDS``: the entities in ``text`` as ``spans.SPANS``.

    Address parts are at most 255, card numbers have 13 to 19 digits and a right
    check digit, phone numbers 9 to 15 digits; other matches are dropped.
    """
    found = with_matches(df, text, PATTERNS, {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))})
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    short = lambda part: F.ltrim(part, F.lit("0"))
    return found.withColumns({
        "ip": F.filter("ip", lambda s: F.forall(F.split(s["value"], r"\."), lambda p: (F.length(short(p)) < 3)
                                                | ((F.length(short(p)) == 3) & (short(p) <= "255")))),
        "card": F.filter("card", lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s))),
        "phone": F.filter("phone", lambda s: F.length(digits(s)).between(9, 15))})


def revealing_words(found: DataFrame, least_texts: int = 3, threshold: float = 0.99, reach: int = REACH) -> DataFrame:
    """``text_key`` and ``words``: the revealing words that each text contains.

    ``found`` has ``text_key``, ``text`` and the columns ``KINDS``. A word reveals an
    entity if it stands within ``reach`` of it in at least ``least_texts`` different
    texts and ``log(p(word, entity) / p(word) p(entity))`` is at least ``threshold``
    of ``-log p(entity)``; 1 means that the word never occurs without the entity.
    Copies of a text count once. Entities end the words that they touch; words inside
    an entity count too, as they may name the owner of another one.
    """
    found = found.withColumn("free", blanked(F.col("text"), labelled(KINDS)))
    readings = F.when(F.greatest(*[F.size(k) for k in KINDS]) > 0, F.concat_ws(" ", "text", "free")).otherwise(F.col("text"))
    beside = stored(_words_beside(found, reach), "words_beside_entities")
    entities = beside.groupBy("entity").agg(F.count_distinct("text_key").alias("entity_texts"))
    texts = found.select(F.count_distinct("text_key")).first()[0]
    # The condition on the logarithms, solved for the number of texts with the word.
    most = F.col("texts") * F.pow(F.greatest(F.lit(texts) / F.col("entity_texts"), F.lit(1.0)), F.lit(1 - threshold))
    candidates = stored(beside.groupBy("entity", "word").agg(F.count("*").alias("texts")).where(F.col("texts") >= least_texts)
                        .join(entities, "entity").groupBy("word").agg(F.max(most + 1e-9).alias("most_texts")), "words_often_beside_entities")
    words = found.select("text_key", F.explode_outer(F.array_distinct(F.regexp_extract_all(F.lower(readings), F.lit(WORD), F.lit(0)))).alias("word"))
    rare = broadcast_if_small(stored(_rare_enough(words, candidates), "rare_words_beside_entities"))
    occurrences = stored(words.join(rare, "word").distinct(), "rare_word_occurrences")
    revealing = occurrences.groupBy("word", "most_texts").agg(F.count("*").alias("texts")).where("texts <= most_texts")
    return occurrences.join(broadcast_if_small(stored(revealing.select("word"), "revealing_terms")), "word").groupBy("text_key").agg(
        F.sort_array(F.collect_set("word")).alias("words"))


def _rare_enough(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` (``word``, ``most_texts``) that may be in so few different texts.

    Texts are dealt out to ``SLOTS`` by their key, and a word is in at least as many texts
    as slots. These are sets of bits that each task unites before anything is shuffled, so
    that common words, nearly all candidates, cost one row a task and not one a text.
    """
    slot = F.pmod(F.xxhash64("text_key"), F.lit(SLOTS))
    seen = [F.bit_or(F.when(F.floor(slot / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).otherwise(F.lit(0).cast("long")))
            for i in range(SLOTS // 64)]
    slots = words.join(broadcast_if_small(candidates.select("word")), "word").groupBy("word").agg(
        sum((F.bit_count(bits) for bits in seen), F.lit(0)).alias("slots"))
    return candidates.join(slots, "word").where("slots <= most_texts").drop("slots")


def _words_beside(found: DataFrame, reach: int) -> DataFrame:
    """Distinct ``entity``, ``word``, ``text_key`` for words near an entity."""
    rows = found.where(F.greatest(*[F.size(k) for k in KINDS]) > 0)
    parts = []
    for kind in KINDS:
        one = rows.where(F.size(kind) > 0).select("text_key", "text", "free", F.explode(kind).alias("s"))
        whole = F.concat_ws(" ", *[part for reading in ("text", "free") for part in _context(F.col(reading), F.col("s"), reach)])
        parts.append(one.select(F.concat(F.lit(kind + ":"), F.lower("s.value")).alias("entity"), F.explode_outer(
            F.regexp_extract_all(F.lower(whole), F.lit(WORD), F.lit(0))).alias("word"), "text_key"))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.union(part)
    return joined.where("word IS NOT NULL").distinct()


def _context(text: Column, span: Column, reach: int) -> tuple[Column, Column]:
    """What stands within ``reach`` before and after ``span``, without words cut in half.

    One character more is read on both sides of either part: if it belongs to a word,
    this word goes on beyond the part and is left out.
    """
    first, last = span["start"] - reach, span["end"] + reach + 1
    before = F.substr(text, F.greatest(first, F.lit(1)).cast("int"), (span["start"] + 2 - F.greatest(first, F.lit(1))).cast("int"))
    after = F.substr(text, span["end"].cast("int"), F.lit(reach + 2))
    before, after = F.regexp_replace(before, LETTER + r"+\z", ""), F.regexp_replace(after, r"\A" + LETTER + "+", "")
    return (F.when(first >= 1, F.regexp_replace(before, r"\A" + LETTER + "+", "")).otherwise(before),
            F.when(F.length(text) >= last, F.regexp_replace(after, LETTER + r"+\z", "")).otherwise(after))


def with_personal_data(documents: DataFrame, text: str = "text", least_texts: int = 3, threshold: float = 0.99, reach: int = REACH) -> DataFrame:
    """``documents`` with the columns ``KINDS``, ``term`` (revealing words) and
    ``private``, all of them as labelled spans. Rows and other columns stay as they
    are; columns of these names are replaced. NULL and empty texts have no spans.

    The last three arguments say, as for ``revealing_words``, from how many texts on,
    how strongly and how near to an entity a word must stand to reveal it.
    """
    key = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_key")
    found = with_entities(documents.select(key, F.col(text).alias("text")))
    words = stored(revealing_words(found, least_texts, threshold, reach), "revealing_words")
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in (*KINDS, "term", "private")])
    marked = with_entities(looked_up(documents.select(others.alias("document"), key, F.col(text).alias("text")), words, "text_key"))
    # The capital I with a dot is the one letter that becomes two in lower case.
    either = F.replace(F.array_join("words", "|"), F.lit("i\u0307"), F.lit("(?:i\u0307|\u0130)"))
    pattern = F.concat(F.lit(f"(?iu)(?<!{LETTER})(?:"), either, F.lit(f")(?!{LETTER})"))
    marked = marked.withColumn("words", F.when(F.col("words").isNotNull(), F.struct(
        pattern.alias("pattern"), blanked(F.col("text"), labelled(KINDS)).alias("free"))))
    marked = with_matches(marked, "words.free", {"term": F.col("words.pattern")})
    return marked.withColumn("private", labelled([*KINDS, "term"])).select("document.*", *KINDS, "term", "private")
