"""Digest trees against a plain computation over small tables."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from panelkit.llm.manifest import build_manifest, digest_fields, fold, prove, verified_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, tree string, digest string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([_h(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def _siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 16
        out += [d for i, d in enumerate(level[first : first + 16], first) if i != at]
        at //= 16
    return out


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0], _leaf(row, row[1]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([leaf for _, leaf, _ in sorted(groups[s], key=lambda g: g[:2])]) for s in names]
    top = _levels([t[-1][0] for t in trees])
    out = []
    for k, name in enumerate(names):
        for at, (doc_id, leaf, row) in enumerate(sorted(groups[name], key=lambda g: g[:2])):
            proof = _h(*_siblings(trees[k], at), *_siblings(top, k))
            text = row[1]
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            out.append((doc_id, leaf, trees[k][-1][0], top[-1][0], proof, text == row[1]))
    return sorted(out)


def _rows():
    rows = [(k * 3, f"Text {k} é", "en", "hot", 9) for k in range(300)]
    rows += [(1000 + k, f"T{k}", None, f"s{k % 17}", None) for k in range(40)]
    rows += [(2000, None, "de", None, None), (2001, "", "de", None, 0), (2002, "UPPER", "de", "", 5), (2003, "x" * 70_000 + "Y", "fr", "S", 1)]
    return [(*r, 7, "t", "d") for r in rows]


def test_proofs_equal_those_computed_in_plain_python(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = verified_documents(spark, str(tmp_path)).collect()
    cols = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "verified")
    assert sorted(tuple(r[c] for c in cols) for r in found) == _expected(_rows())
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_tables_of_few_rows(spark, tmp_path, count):
    spark.createDataFrame(_rows()[:count], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = verified_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found) == _expected(_rows()[:count])


def test_repeated_rows_and_single_requests(spark):
    rows = spark.range(700).select((F.col("id") % 2).alias("doc_id"), F.lit("s").alias("source")).withColumn("leaf", digest_fields(F.col("doc_id"), F.lit(None)))
    manifest = build_manifest(rows, "source", "doc_id", "leaf")
    assert manifest.leaves.agg(F.count("*"), F.countDistinct("rank"), F.max("rank")).first() == (700, 700, 699)
    one = prove(manifest, manifest.leaves.where("rank = 333")).select("rank", fold(F.col("leaf"), F.col("proof")).alias("top")).collect()
    assert [tuple(r) for r in one] == [(333, manifest.root)]
