"""The pipeline's stages on odd rows, and links in clusters of many blocks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lathe.llm import mixing, near_dup, secrets, toxicity
from lathe.llm.exact_dup import drop_equal_texts
from lathe.llm.near_dup import drop_near_duplicates
from lathe.llm.packing import pack_documents
from tests.llm.rows import SCHEMA, documents

#: Columns named like those that the stages add for themselves.
CLASHES = ["label", "pick", "_id", "_kept_id", "kept_id", "_mix_id", "copies", "_copy", "row", "toxicity", "_toxicity",
           "id", "node", "component", "block", "shard"]


def test_stages_keep_columns_and_rows_with_clashing_names(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    for name in CLASHES:
        docs = docs.withColumn(name, F.lit(name))
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id bigint, toxic int")
    assert secrets.find_secrets(docs).count() == docs.count()
    clean = toxicity.drop_toxic(docs, labels, threshold=1.1)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    for stage in (drop_equal_texts, drop_near_duplicates, mixing.repeat_to_mix):
        out = stage(docs)
        assert out.columns == docs.columns and out.count()
    assert pack_documents(docs).count()


def test_rows_with_null_and_repeated_ids_are_repeated_one_by_one(spark):
    words = "one two three four five six seven eight"
    rows = [(None, f"{words} {i}", "a") for i in range(5)] + [(7, words, "a"), (7, f"{words} more", "a"), (8, "", "b"), (8, "", "b")]
    rows += [(9, words, "b")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    planned = mixing.mix_sources(docs.withColumn("row", F.xxhash64(*docs.columns)), "row", whole_documents=True)
    out = Counter(map(tuple, mixing.repeat_to_mix(docs).collect()))
    assert sum(out.values()) == planned.agg(F.sum("copies")).first()[0]
    assert set(out) <= set(rows) and all(n <= 3 * rows.count(r) for r, n in out.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_link_joins_two_large_families(spark, monkeypatch, seed):
    """Each family fills several blocks, and only one late member of each is linked."""
    monkeypatch.setattr(near_dup, "BLOCK", 60)
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(360)]

    def member(changed, own):
        out = [f"x{i}" if i < changed else w for i, w in enumerate(words)]
        out[-own] = f"own{own}"
        return " ".join(out)

    texts = [member(0, i) for i in range(1, 101)] + [member(90, i) for i in range(1, 101)]
    ids = rng.sample(range(10 ** 6), len(texts) + 2)
    ids.sort(key=lambda i: i > 900_000)
    rows = list(zip(ids, [*texts, member(30, 120), member(60, 121)], strict=True))
    out = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=2).collect()
    assert {r.component_id for r in out} == {min(ids)}
