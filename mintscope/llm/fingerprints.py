"""Order MinHash fingerprints of texts, which reflect edit distance.

A text's elements are its runs of three words, numbered by occurrence. Each part
of the fingerprint ranks all elements by a hash function of its own and takes the
first and the last, which are its minima in one order and in the reverse. It puts
them in the order in which the text has them, and hashes the pair. Two texts thus
agree in a part only if they share both elements in the same order, so moved
passages lower the likeness as much as changed ones.

All of it is Spark SQL; texts never leave the JVM. The ranks are aggregated over
one row for each element, in compiled code and without a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 3
PARTS = 64
AT_ONCE = 16  # more parts in one row make a method too long for Java to compile
PLACE_BITS = 24


def _held(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as column ``name``, calculated once for each row.

    The optimiser copies a plain column's expression to where it is used, and
    within a lambda function that means once for every element.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def _marked(number: Column, place: Column) -> Column:
    """``number`` with its last bits replaced by a place in the text."""
    return number.bitwiseAND(-(1 << PLACE_BITS)).bitwiseOR(place)


def _place(marked: Column) -> Column:
    return marked.bitwiseAND((1 << PLACE_BITS) - 1)


def _elements(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the column ``_elements`` in place of ``text``: the hash of every
    run and of its number among equal ones, marked with its place."""
    value = F.coalesce(text, F.lit(""))
    df = _held(df, "_words", F.split(value, F.when(F.instr(value, " ") > 0, " ").otherwise(""))).drop(text)
    # Sorted by hash, equal runs follow each other in the order of their places.
    df = _held(df, "_runs", F.sort_array(F.transform("_words", lambda w, i: _marked(
        F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, RUN_WORDS))), i.cast("long"))))).drop("_words")

    def repeats(runs: str) -> Callable[[Column, Column], Column]:
        return lambda run, i: F.shiftright(run, PLACE_BITS).eqNullSafe(F.shiftright(F.get(runs, i - 1), PLACE_BITS))

    # The first of equal runs stands for itself. The few others are numbered.
    df = _held(df, "_again", F.filter("_runs", repeats("_runs")))
    df = _held(df, "_starts", F.filter(F.transform("_again", lambda run, i: F.when(~repeats("_again")(run, i), i)),
                                       lambda i: i.isNotNull()))
    numbered = F.flatten(F.transform("_starts", lambda start, k: F.transform(
        F.slice("_again", start + 1, F.coalesce(F.get("_starts", k + 1), F.size("_again")) - start),
        lambda run, n: _marked(F.xxhash64(F.shiftright(run, PLACE_BITS), n), _place(run)))))
    single = F.filter("_runs", lambda run, i: ~repeats("_runs")(run, i))
    return _held(df, "_elements", F.when(F.size("_again") == 0, F.col("_runs")).otherwise(F.concat(single, numbered))).drop(
        "_runs", "_again", "_starts")


def fingerprints(df: DataFrame, key: list[str], texts: dict[str, str]) -> DataFrame:
    """The fingerprint, an array of ``PARTS`` longs, of several texts in each row.

    ``texts`` maps a column to the name of its fingerprint. Returns these and the
    columns ``key``, which tell rows apart; rows that agree in them must be equal.

    A run begins at every word and holds up to three words; words are what stands
    between blanks. In a text without blanks every sign counts as a word. Every
    part chooses from all runs of the text. Equal texts have equal fingerprints,
    and a null text has that of an empty one.
    """
    rows = df.select(*key, F.posexplode(F.array(*texts)).alias("_text", "_value"))
    first, last = [f"_first{k}" for k in range(AT_ONCE)], [f"_last{k}" for k in range(AT_ONCE)]
    turns = F.explode(F.sequence(F.lit(0), F.lit(PARTS - AT_ONCE), F.lit(AT_ONCE))).alias("_turn")
    element = F.col("_element")
    ranks = (_elements(rows, "_value").select(*key, "_text", turns, "_elements")
             .select(*key, "_text", "_turn", F.explode("_elements").alias("_element"))
             .select(*key, "_text", "_turn", *[
                 _marked(F.xxhash64(F.shiftright(element, PLACE_BITS), F.col("_turn") + k), _place(element)).alias(name)
                 for k, name in enumerate(first)]))
    ends = ranks.groupBy(*key, "_text", "_turn").agg(*[F.min(a).alias(a) for a in first],
                                                     *[F.max(a).alias(b) for a, b in zip(first, last)])

    def part(a: Column, b: Column) -> Column:
        x, y = F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS)
        return F.when(_place(a) > _place(b), F.xxhash64(y, x)).otherwise(F.xxhash64(x, y))

    parts = ends.select(*key, "_text", F.struct("_turn", F.array(*[part(F.col(a), F.col(b)) for a, b in zip(first, last)])
                                                .alias("parts")).alias("_some"))
    return parts.groupBy(*key).agg(*[
        F.flatten(F.sort_array(F.collect_list(F.when(F.col("_text") == i, F.col("_some"))))["parts"]).alias(name)
        for i, name in enumerate(texts.values())])


def likeness(a: str, b: str) -> Column:
    """Share of the parts in which two fingerprints agree, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(PARTS))


def as_text(fingerprint: str) -> Column:
    """A fingerprint in hexadecimal, 16 digits a part."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
