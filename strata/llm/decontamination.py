"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a question that was
re-parameterised keeps its template. Windows of template words are hash-joined
with those of the benchmark; a document that holds most of an item's windows
is then checked for slot consistency: at one place of the document, each value
of the item must stand for one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.joins import bounded_broadcast

#: Placeholders, as characters that no template word holds otherwise.
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
#: Units of measure and currency that follow or enclose a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l gal s sec secs min mins h hr hrs "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "dollar dollars cent cents euro euros percent degrees km/h mph kph"
).split()
#: Words that are no names although a sentence may begin with them. Words that are also first names are left out.
COMMON = (
    "The An This That These Those There Here It Its He She They We You His Her Their Our Your My One Some Any All Both Each Every Many Most Much "
    "More Few No None Not Another Other Such Same What When Where Which Who Whom Whose Why How Is Are Was Were Be Been Do Does Did Has Have Had Can "
    "Could Would Should Must Might Shall If Then Than Else And Or But So Because Since Although Though While Until Unless Whether As At By For From In "
    "Into Of Off On Onto Out Over Under Up Down To With Without Within After Before During Between Among Through Across Against Along Around About "
    "Above Below Behind Near Now Later Today Yesterday Tomorrow Once Twice First Second Third Last Next Finally Also Only Just Even Still Yet "
    "However Therefore Thus Hence Instead Together Again Two Three Four Five Six Seven Eight Nine Ten Half Suppose Assume Given Let Find Calculate "
    "Compute Determine Evaluate Solve Simplify Write Name List Explain Describe Choose Select Consider Show Prove Estimate Round Convert Complete "
    "Question Answer Problem Example Note Please Yes"
).split()
#: A place before all offsets, to which a document's first occurrences are the nearest.
BEFORE = -(1 << 40)
#: Letters of scripts written without spaces (Thai, Lao, Burmese, Khmer, Japanese and Chinese), each a word of its own.
UNSPACED = "[\\x{E00}-\\x{EFF}\\x{1000}-\\x{109F}\\x{1780}-\\x{17FF}\\x{3040}-\\x{30FF}\\x{3400}-\\x{9FFF}\\x{F900}-\\x{FAFF}\\x{20000}-\\x{3FFFF}]"
_SPACE = "[\\x20\\x09-\\x0D]"
_WORD = "[^\\x20\\x09-\\x0D]"


def template_words(text: Column) -> tuple[Column, Column]:
    """Template words of the whole text, and the words that they stand for, position by position.

    Tokens without a letter or digit are left out, and letters that follow a
    number at once are a word of their own. A capitalised word is a name unless
    it is a common one. The rest of the text has no say in that, so a copy has
    the same template wherever it lies.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = F.regexp_replace(text, f"(?=[\\x{{E00}}-\\x{{3FFFF}}])({UNSPACED})", " $1 ")
    text = F.when(F.octet_length(text) == F.length(text), text).otherwise(spaced)
    plain = F.regexp_replace(text, f"(?<!{_WORD})[^\\p{{L}}\\p{{N}}\\x20\\x09-\\x0D]+(?!{_WORD})", "")
    attached = f"(\\p{{N}}[^\\p{{L}}\\p{{N}}\\x20\\x09-\\x0D]*+)(?=\\p{{L}})(?<!\\p{{L}}{_WORD}{{1,16}})"
    plain = F.regexp_replace(plain, attached, "$1 ")
    number = F.regexp_replace(plain, f"(?<!{_WORD})[^\\p{{L}}\\p{{N}}\\x20\\x09-\\x0D]*\\p{{N}}[^\\p{{L}}\\x20\\x09-\\x0D]*(?!{_WORD})", NUMBER)
    unit = F.regexp_replace(number, f"(?<={NUMBER}\\x20)(?i:{'|'.join(UNITS)})(?![\\p{{L}}\\p{{N}}/])", UNIT)
    common = f"(?:{'|'.join(COMMON)})(?!\\p{{L}})"
    begins = f"(?=\\p{{Lu}}\\p{{Ll}})(?<![^\\x20\\x09-\\x0D\"'(\\[\u201c\u2018])"
    name = F.regexp_replace(unit, f"{begins}(?!{common})\\p{{Lu}}\\p{{Ll}}+(?!{_WORD}*[\\p{{L}}\\p{{N}}])", NAME)
    bare = F.regexp_replace(F.lower(name), f"[^\\p{{L}}\\p{{N}}{NUMBER}{NAME}{UNIT}\\x20\\x09-\\x0D]+", "")
    return _words(bare), _words(plain)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{_SPACE}+"), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_hashes(words: Column, width: int) -> Column:
    """Hash of the ``width`` words from each position on; fewer words give one window."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))).otherwise(
            F.array().cast("array<long>")
        )

    return _bound(words, hashes)


def slots(templates: Column, words: Column, start: Column, width: int) -> Column:
    """The words behind the placeholders of a window, in order."""
    inside = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.when(F.get(templates, start + k).isin(NUMBER, NAME, UNIT), F.get(words, start + k)))
    return F.filter(inside, lambda x: x.isNotNull())


def rarest_windows(wanted: DataFrame, coverage: float) -> DataFrame:
    """Of each item's windows ``(item_id, of, window)`` those that the fewest items have, just so many that a document with enough of all holds one."""
    items = wanted.groupBy("window").agg(F.count("*").alias("items"))
    rank = F.row_number().over(W.partitionBy("item_id", "of").orderBy("items", "window"))
    ranked = wanted.join(items, "window").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= F.col("of") - F.ceil(coverage * F.col("of")) + 1).select("item_id", "of", "window")


def covered_items(seen: DataFrame, wanted: DataFrame, coverage: float, folder: str) -> DataFrame:
    """Pairs of a document and an item with the share of the item's windows that the document has, if it is ``coverage`` or more.

    Only an item's rarest windows lead to it, so windows that many items share
    cost no more than others.
    """
    hits = stored(seen.join(bounded_broadcast(wanted.select("window").distinct()), "window", "left_semi").distinct(), f"{folder}/hits")
    found = hits.join(bounded_broadcast(rarest_windows(wanted, coverage)), "window").select("doc_id", "item_id", "of").distinct()
    matched = found.join(bounded_broadcast(wanted), ["item_id", "of"]).join(hits, ["doc_id", "window"]).groupBy("doc_id", "item_id", "of").count()
    return matched.where(F.col("count") >= coverage * F.col("of")).select("doc_id", "item_id", "of", (F.col("count") / F.col("of")).alias("coverage"))


def placed_windows(rows: DataFrame, key: str, width: int, value: str) -> DataFrame:
    """``(key, window, position, value)``: every occurrence of each window, and its slots."""
    templates, words = template_words(F.col("text"))
    split = rows.select(key, templates.alias("templates"), words.alias("words"))
    at = split.select(key, "templates", "words", F.posexplode(window_hashes(F.col("templates"), width)).alias("position", "window"))
    return at.select(key, "window", "position", slots(F.col("templates"), F.col("words"), F.col("position"), width).alias(value))


def chosen_windows(found: DataFrame, width: int, coverage: float) -> DataFrame:
    """For each place where a document may hold an item, the occurrence of each item window that belongs to it.

    ``found`` has ``doc_id``, ``item_id``, ``of`` (windows of the item), ``at``
    (a window's position in the item), ``offset`` (from there to its position
    in the document) and the slots ``theirs`` and ``ours``. An unbroken copy
    has one offset. Each added or dropped word shifts the rest and costs
    ``width - 1`` windows, which bounds the breaks and so gives the least size
    of a copy's longest part. Around the offset of each such part, the nearest
    occurrences are chosen. One more place, ``BEFORE``, takes the first
    occurrences in the document, for copies whose parts lie far apart.
    """
    pair = ["doc_id", "item_id", "of"]
    least = coverage * F.col("of") / (1 + (1 - coverage) * F.col("of") / max(1, width - 1))
    parts = found.groupBy(*pair, "offset").agg(F.countDistinct("at").alias("n")).where(F.col("n") >= least)
    cell = F.floor(F.col("offset") / F.col("of"))
    near = parts.select(*pair, F.col("offset").alias("place"), F.explode(F.sequence(cell - 1, cell + 1)).alias("cell"))
    distance = F.abs(F.col("offset") - F.col("place"))
    around = found.withColumn("cell", cell).join(near, [*pair, "cell"]).where(distance <= F.col("of")).drop("cell")
    placed = around.unionByName(found.withColumn("place", F.lit(BEFORE)))
    nearest = F.min_by(F.struct("theirs", "ours"), F.struct(distance, "offset"))
    return placed.groupBy(*pair, "place", "at").agg(nearest.alias("slots")).select(*pair, "place", "slots.theirs", "slots.ours")


def short_leaks(docs: DataFrame, items: DataFrame, width: int) -> DataFrame | None:
    """Pairs of a document and an item of fewer than ``width`` words that it holds word for word, if there are such items."""
    outer = "^[\\p{Ps}\\p{Pi}\"'*_]+|[^\\p{L}\\p{N}\\p{Sc}%]+$"
    exact = F.transform(template_words(F.col("text"))[1], lambda w: F.lower(F.regexp_replace(w, outer, "")))
    short = items.select("item_id", exact.alias("words")).where((F.size("words") > 0) & (F.size("words") < width))
    lengths = [r.n for r in short.select(F.size("words").alias("n")).distinct().collect()]
    if not lengths:
        return None
    wanted = short.select("item_id", F.explode(window_hashes(F.col("words"), width)).alias("window")).distinct()
    windows = F.array_distinct(F.concat(*[window_hashes(F.col("words"), n) for n in lengths]))
    seen = docs.select("doc_id", exact.alias("words")).select("doc_id", F.explode(windows).alias("window"))
    return seen.join(bounded_broadcast(wanted), "window").select("doc_id", "item_id").distinct()


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, folder: str, *, width: int = 5, coverage: float = 0.8, consistency: float = 0.8
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, word for word or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A pair is returned if the document
    holds at least ``coverage`` of the item's distinct template windows, and at
    one place of the document at least ``consistency`` of the matched slots
    agree on one value for each value of the item. An item of fewer than
    ``width`` words has too short a template to tell: it is found word for word
    in any document, and with other values only in one of as many words.
    Returns ``doc_id``, ``item_id``, ``coverage`` and ``consistency`` (of the
    best place; 1 where no slot was matched). Texts without words, or NULL, and
    rows without an id match nothing. Repeated rows count as one; items with
    equal texts are each returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    hashed = items.select("item_id", F.array_distinct(window_hashes(template_words(F.col("text"))[0], width)).alias("windows"))
    wanted = hashed.select("item_id", F.size("windows").alias("of"), F.explode("windows").alias("window")).distinct()
    wanted = stored(wanted, f"{folder}/item_windows")

    seen = docs.select("doc_id", F.explode(F.array_distinct(window_hashes(template_words(F.col("text"))[0], width))).alias("window"))
    pairs = stored(covered_items(seen, wanted, coverage, folder), f"{folder}/pairs")

    theirs = placed_windows(items.join(pairs.select("item_id").distinct(), "item_id", "left_semi"), "item_id", width, "theirs")
    theirs = theirs.groupBy("item_id", "window").agg(F.min("position").alias("at"), F.min_by("theirs", "position").alias("theirs"))
    suspects = docs.join(bounded_broadcast(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    expected = pairs.drop("coverage").join(bounded_broadcast(theirs), "item_id")
    ours = placed_windows(suspects, "doc_id", width, "ours").join(expected, ["doc_id", "window"])
    offset = (F.col("position") - F.col("at")).cast("long").alias("offset")
    found = stored(ours.select("doc_id", "item_id", "of", "at", offset, "theirs", "ours"), f"{folder}/places")

    place = ["doc_id", "item_id", "place"]
    chosen = stored(chosen_windows(found, width, coverage), f"{folder}/chosen")
    held = chosen.groupBy(*place, "of").count().where(F.col("count") >= coverage * F.col("of")).select(*place)
    values = chosen.select(*place, F.explode(F.arrays_zip("theirs", "ours")).alias("slot"))
    agreed = values.groupBy(*place, "slot").count().groupBy(*place, "slot.theirs").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    checked = held.join(agreed.groupBy(*place).agg((F.sum("most") / F.sum("all")).alias("consistency")), place, "left")
    best = checked.groupBy("doc_id", "item_id").agg(F.max(F.coalesce("consistency", F.lit(1.0))).alias("consistency"))
    leaks = pairs.drop("of").join(best, ["doc_id", "item_id"]).where(F.col("consistency") >= consistency)
    short = short_leaks(docs, items, width)
    if short is None:
        return leaks
    return leaks.unionByName(short.withColumns({"coverage": F.lit(1.0), "consistency": F.lit(1.0)})).dropDuplicates(["doc_id", "item_id"])
