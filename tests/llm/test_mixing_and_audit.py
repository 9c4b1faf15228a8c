"""Source mixing and filter audits against plain Python on made-up documents."""

import random
import re
from fractions import Fraction
from itertools import permutations

from pyspark.sql import functions as F

from meridian.llm.audit import FIELD_BITS, filter_interactions, packed_outcomes
from meridian.llm.mixing import mix_sources, mixed_words

from helpers import write_tables

DOCS = "doc_id bigint, text string, source string, lang string, place string"


def words(count, rng):
    return " ".join(rng.choice(["so", "Alpha", "beta", "GAMMA", "é", "x" * 40]) for _ in range(count))


def documents(seed=1, count=400):
    rng = random.Random(seed)
    rows = [(i, words(rng.choice([1, 30, 150, 400]), rng), rng.choice(["a", "a", "a", "b", "c", "d", None]),
             rng.choice(["en", "de", None, ""]), "x") for i in range(count)]
    return rows + [(count, None, "a", "en", None), (count + 1, "", "b", "en", None), (count + 2, " \t ", "é", "fr", None),
                   (count + 3, words(20000, rng), "c", "de", None)] + [(count + 4 + i, rows[0][1], "a", "en", "y") for i in range(50)]


def size(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def test_each_source_comes_near_its_target(spark, tmp_base):
    rows = documents()
    base = write_tables(spark, tmp_base, {"documents": (rows, DOCS)})
    got = {r.doc_id: r for r in mixed_words(spark, base).collect()}
    assert {i: r["size"] for i, r in got.items()} == {r[0]: size(r[1]) for r in rows}
    names = sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    total = {s: sum(size(r[1]) for r in rows if r[2] == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = {}, Fraction(3 * sum(total.values()), 2)
    while len(target) < len(names):  # fix what is above twice its size, share the rest anew
        unset = [s for s in names if s not in target]
        shares = {s: left * weight[s] / sum(weight[t] for t in unset) for s in unset}
        above = [s for s in unset if shares[s] >= 2 * total[s]]
        for s in above or unset:
            target[s] = 2 * total[s] if above else shares[s]
            left -= target[s] if above else 0
    for source in names:
        mine = [got[r[0]] for r in rows if r[2] == source]
        assert all(abs(r.target - target[source]) < 1e-6 * (1 + target[source]) for r in mine)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[source]) <= max(r["size"] for r in mine)
    assert sum(r.taken for r in got.values()) <= 1.5 * sum(total.values())
    assert {r.doc_id: r.taken for r in mixed_words(spark, base).collect()} == {i: r.taken for i, r in got.items()}


def test_every_start_of_the_mix_keeps_the_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "ab"[i % 2]) for i in range(600)], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    mix, taken = mix_sources(docs, weights, Fraction(1, 2))
    served = {"a": 0, "b": 0}
    rows = sorted(mix.collect(), key=lambda r: r.finish)
    for row in rows:
        served[row.source] += row["size"]
        assert abs(served["a"] / 3 - served["b"]) <= 9
    assert sum(served.values()) == sum(r.taken for r in taken.collect()) > 1400


def test_mix_of_odd_and_no_rows(spark):
    weights = spark.createDataFrame([("a", 1), (None, 2)], "source string, weight int")
    rows = [(1, "x y", "a"), (1, "x y", "a"), (None, "x", None), (None, "x", None), (2, None, "a"), (3, "x", "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix, taken = mix_sources(docs, weights, Fraction(4), repeats=2)
    assert sorted((r.id or 0, r.taken) for r in taken.collect()) == [(0, 2), (0, 2), (1, 4), (1, 4), (2, 0), (3, 0)]
    assert mix.count() == 8
    mix, taken = mix_sources(docs.limit(0), weights)
    assert mix.collect() == taken.collect() == []


def audit_by_rows(rows, labels):
    """The same by applying every order of the filters to every row."""
    seen, parts = set(), {}
    for doc_id, text, _, lang, _ in sorted(rows):
        text = text or ""
        tokens = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(tokens) < 200, "B": 100 * len(set(tokens)) < 50 * len(tokens),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_audit_equals_filtering_row_by_row(spark, tmp_base):
    rows = documents(2, 150)
    rows += [(1000, "a # b", "a", "en", None), (1001, "a # b", "a", "de", None), (1002, " ".join(map(str, range(300))), "a", "de", None)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 1003, 2)}
    base = write_tables(spark, tmp_base, {
        "documents": (rows, DOCS), "labels": ([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")})
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_interactions(spark, base).collect()}
    assert got == audit_by_rows(rows, labels)


def test_audit_of_no_rows(spark, tmp_base):
    base = write_tables(spark, tmp_base, {"documents": ([], DOCS), "labels": ([], "doc_id bigint, quality int, toxic int")})
    assert filter_interactions(spark, base).collect() == []


def test_packed_fields_do_not_overflow():
    most = (1 << FIELD_BITS) - 1
    total = packed_outcomes("AB", 0b11) * most  # orders AB, BA: the first step removes everything
    assert [total >> FIELD_BITS * at & most for at in range(4)] == [most, 0, most, 0]
