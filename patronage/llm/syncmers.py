"""Document fingerprints from closed syncmers.

A word k-gram is an anchor (a closed syncmer) if the smallest of its word hashes stands first or
last in it. That depends on the k-gram alone, not on its neighbours, so texts that share a passage
share its anchors wherever the passage stands, and the anchors' places line the texts up. The
fingerprint keeps all anchors with their places, and two texts are as alike as the share of their
words that lie in anchors which match in the same order. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def syncmer_anchors(text: Column, gram_words: int = 5) -> Column:
    """The anchors of a text in order, as structs of place (word number) and hash.

    A text of 1 to ``gram_words`` words has one anchor, its whole word sequence; an empty or null
    text has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return F.element_at(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: _anchors_of(h, gram_words)), 1)


def _anchors_of(hashes: Column, gram_words: int) -> Column:
    last = F.size(hashes) - gram_words
    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(hashes).alias("hash")))

    def at(place: Column, i: int) -> Column:
        return F.get(hashes, place + i)

    def is_anchor(place: Column) -> Column:
        return F.least(at(place, 0), at(place, gram_words - 1)) <= F.least(*(at(place, i) for i in range(1, gram_words - 1)))

    anchors = F.transform(
        F.filter(F.sequence(F.lit(0), last), is_anchor),
        lambda place: F.struct(place.alias("place"), F.xxhash64(*(at(place, i) for i in range(gram_words))).alias("hash")),
    )
    return F.when(last > 0, anchors).when(F.size(hashes) > 0, whole).otherwise(F.slice(whole, 1, 0))


def anchor_fingerprint(anchors: Column) -> Column:
    """All anchors in order, each as one number: 32 bits of its hash, then 32 bits of its place."""
    return F.transform(anchors, lambda a: F.shiftleft(F.shiftright(a["hash"], 32), 32) + a["place"])


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each anchor; '' without anchors."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _numbered(fingerprint: Column, side: int) -> Column:
    """Anchors with a key of their hash and how many equal ones stand before."""

    def entries(anchors: Column, hashes: Column) -> Column:
        def entry(anchor: Column, i: Column) -> Column:
            own = F.get(hashes, i)
            before = F.when(F.get(hashes, i - 1) == own, i + 1 - F.array_position(hashes, own)).otherwise(0)
            return F.struct((F.shiftleft(own, 32) + before).alias("key"), F.lit(side).alias("side"), _place(anchor).alias("place"))

        return F.transform(anchors, entry)

    return _let(F.sort_array(fingerprint), lambda anchors: _let(F.transform(anchors, lambda a: F.shiftright(a, 32)), lambda hashes: entries(anchors, hashes)))


def _matches(fingerprint: Column, other: Column) -> Column:
    """Pairs of places (a, b) of equal anchors, by a."""

    def pairs(entries: Column) -> Column:
        def pair(entry: Column, i: Column) -> Column:
            return F.when(F.get(entries, i - 1)["key"] == entry["key"], F.struct(F.get(entries, i - 1)["place"].alias("a"), entry["place"].alias("b")))

        return F.sort_array(F.array_compact(F.transform(entries, pair)))

    return _let(F.sort_array(F.concat(_numbered(fingerprint, 0), _numbered(other, 1))), pairs)


def _new_words(places: Column, gram_words: int) -> Column:
    """How many words each anchor covers up to the next one."""
    return F.transform(places, lambda place, i: F.least(F.lit(gram_words), F.get(places, i + 1) - place))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _words_in_order(matches: Column, gram_words: int) -> Column:
    """The most words that matches cover which stand in the same order in both texts.

    Neighbouring matches with the same shift form a block; the best chain of blocks is taken.
    """

    def shift(i: Column) -> Column:
        return F.get(matches, i)["b"] - F.get(matches, i)["a"]

    def best(starts: Column, words: Column) -> Column:
        def block(start: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(starts, i + 1), F.size(matches))
            return F.struct(
                F.get(matches, start)["b"].alias("first"), F.get(matches, stop - 1)["b"].alias("last"), _total(F.slice(words, start + 1, stop - start)).alias("words")
            )

        def add(chains: Column, own: Column) -> Column:
            before = F.transform(F.filter(chains, lambda c: c["last"] < own["first"]), lambda c: c["words"])
            chain = F.struct(own["last"].alias("last"), (own["words"] + F.coalesce(F.array_max(before), F.lit(0))).alias("words"))
            return F.concat(chains, F.array(chain))

        none = F.array().cast("array<struct<last:int,words:int>>")
        return F.aggregate(F.transform(starts, block), none, add, lambda chains: F.array_max(F.transform(chains, lambda c: c["words"])))

    starts = F.array_compact(F.transform(matches, lambda _, i: F.when((i == 0) | (shift(i) != shift(i - 1)), i)))
    words = _new_words(F.transform(matches, lambda m: m["a"]), gram_words)
    return F.coalesce(_let(starts, lambda at: _let(words, lambda own: best(at, own))), F.lit(0))


def likeness(fingerprint: Column, other: Column, gram_words: int = 5) -> Column:
    """The share (0 to 1) of words of two texts in anchors that match in the same order; 1 if both
    have none."""
    covered = [_let(F.transform(f, _place), lambda places: _total(_new_words(places, gram_words))) for f in (fingerprint, other)]
    shared = _let(_matches(fingerprint, other), lambda matches: _words_in_order(matches, gram_words))
    total = covered[0] + covered[1]
    return F.when(total == 0, 1.0).otherwise(F.least(F.lit(1.0), 2 * shared / total))
