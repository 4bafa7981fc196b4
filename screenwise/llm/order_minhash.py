"""Document fingerprints that follow edit distance: Order MinHash in DataFrame functions.

Every word starts a k-mer of words. K-mers that repeat are numbered, so counts
matter. Each position of the fingerprint ranks all numbered k-mers of the text
by an order of its own, takes the first few, puts them back into text order and
hashes them together. Two texts agree in a position if they share the same k-mers in
the same order, so moving text around lowers the likeness as well as changing
it does.

The orders are rotations of one hash: position j starts at the j-th of equally
spaced points on the circle of hash values and takes the k-mers that follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Low bits of a sorted entry that hold the k-mer's place in the text; the bits above hold its hash.
PLACE_BITS = 30
PLACES = (1 << PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for a row."""
    return F.transform(F.array(value), use)[0]


def _entry(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACES).bitwiseOR(place)


def _unlike(entries: Column, key: Callable[[Column], Column], back: int = 1) -> Column:
    """Sorted entries whose key differs from that of the entry ``back`` places before."""
    return F.filter(entries, lambda x, i: ~key(x).eqNullSafe(key(F.get(entries, i - back))))


def fingerprint(text: Column, k: int = 2, positions_bits: int = 6, chosen: int = 2) -> Column:
    """The fingerprint of a text: ``2 ** positions_bits`` strings of four hexadecimal digits.

    Words end at spaces and line breaks. The last k-mers of a text are shorter;
    a null or empty text has a single empty word.
    """
    hashed = lambda x: F.shiftright(x, PLACE_BITS)
    place = lambda x: x.bitwiseAND(PLACES)
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " ")

    def kmers(words: Column) -> Column:
        parts = lambda word, i: [word, *(F.get(words, i + n) for n in range(1, k))]
        return F.transform(words, lambda word, i: _entry(F.xxhash64(*parts(word, i)), i))

    def numbered(entries: Column) -> Column:
        """Entries hashed anew with their number among those of the same k-mer."""
        starts = F.array_compact(
            F.transform(entries, lambda x, i: F.when(~hashed(x).eqNullSafe(hashed(F.get(entries, i - 1))), i))
        )

        def run(starts: Column, start: Column, i: Column) -> Column:
            places = F.sequence(start, F.coalesce(F.get(starts, i + 1), F.size(entries)) - 1)
            return F.transform(
                places, lambda at: _entry(F.xxhash64(hashed(F.get(entries, at)), at - start), place(F.get(entries, at)))
            )

        return _let(starts, lambda starts: F.flatten(F.transform(starts, lambda start, i: run(starts, start, i))))

    # the circle has a sector for each position, numbered from the lowest signed hash
    sector = lambda x: F.shiftright(x, 64 - positions_bits)
    lowest, sectors = -(1 << positions_bits - 1), 1 << positions_bits

    def drawn(entries: Column) -> Column:
        """What each position takes, from the first few entries of every sector."""

        def digits(at: Column) -> Column:
            taken = [F.get(entries, F.pmod(at + n, F.size(entries))) for n in range(chosen)]
            in_order = F.sort_array(F.array(*[F.struct(place(x).alias("at"), hashed(x).alias("x")) for x in taken]))
            together = _let(in_order, lambda x: F.xxhash64(*[x[n]["x"] for n in range(chosen)]))
            return F.lpad(F.lower(F.hex(together.bitwiseAND(0xFFFF))), 4, "0")

        def reached(x: Column, i: Column) -> Column:
            # the points after the entry before, up to this entry's sector, take what starts here
            before = F.coalesce(sector(F.get(entries, i - 1)), F.lit(lowest - 1).cast("long"))
            points = (sector(x) - before).cast("int")
            return F.when(points > 0, F.array_repeat(digits(i), points)).otherwise(F.array().cast("array<string>"))

        after = (lowest + sectors - 1 - sector(F.element_at(entries, -1))).cast("int")
        return F.concat(F.flatten(F.transform(entries, reached)), F.array_repeat(digits(F.lit(0)), after))

    return _let(_let(F.sort_array(_let(F.sort_array(_let(words, kmers)), numbered)), lambda x: _unlike(x, sector, chosen)), drawn)


def likeness(left: Column, right: Column) -> Column:
    """The share of positions in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.size(left)


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Every row with the ``text`` and ``fingerprint`` of the next one by descending ``doc_id``, as ``next``.

    The last row is followed by the first. Rows that repeat an id follow each
    other by text; null ids come last. The ids are cut into ``parts`` ranges
    (by default several for each shuffle partition, so that these get even
    shares) at ids that occur, and the first row of a range also visits the
    range before it, so every row finds its successor in its own range.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = [n / parts for n in range(1, parts)]
    bounds = docs.agg(F.percentile_approx(key, cuts, 10 * parts).alias("cuts"), F.max(key).alias("last")).first()
    ends = sorted({*(bounds["cuts"] or []), *([] if bounds["last"] is None else [bounds["last"]])})
    listed = F.array_compact(F.split(F.lit(",".join(map(str, ends)) or None), ",").cast("array<long>"))
    own = F.least(F.coalesce(F.size(F.filter(listed, lambda end: end < key)), F.lit(0)), F.lit(max(0, len(ends) - 1)))
    visits = F.when(F.array_contains(listed, key), F.array(F.pmod(own + 1, F.lit(max(1, len(ends)))))).otherwise(F.array().cast("array<int>"))
    targets = F.concat(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("visitor"))),
        F.transform(visits, lambda x: F.struct(x.alias("range"), F.lit(True).alias("visitor"))),
    )
    dealt = docs.select("*", F.explode(targets).alias("at")).select("*", "at.range", "at.visitor").drop("at")
    order = Window.partitionBy("range").orderBy("visitor", F.desc_nulls_last("doc_id"), "text")
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return dealt.select("*", following.alias("next")).where("not visitor").drop("range", "visitor")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts, of edited texts, and how alike they are.

    The edit replaces the last third of a text by as many characters from the
    start of the next document, or all it has. Returns ``doc_id, text,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next``;
    null texts count as empty.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(own.withColumn("fingerprint", fingerprint(F.col("text"))))
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 3)))"), F.substring(F.col("next.text"), F.lit(1), third))
    both = paired.withColumn("edited_text", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
    return both.select(
        "doc_id", "text", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )
