"""Sharding, URL rules, chat strings and nearest vectors on small rows made for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from cinesift.llm import chat, nearest, sharding, url_filter


def test_added_shard_only_takes_rows(spark):
    rows = [(i, "x" * (i % 7)) for i in range(3000)] + [(None, None), (5, "x" * 5), (5, "x" * 5)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), [1, 1, 2], [1, 1, 2, 1]).toPandas()
    assert ((out["shard"] == out["grown_shard"]) | (out["grown_shard"] == 3)).all()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in out.groupby("shard"))
    sizes = out.groupby("shard").size() / len(out)
    assert abs(sizes[2] - 0.5) < 0.05 and abs(sizes[0] - 0.25) < 0.05


def test_longest_rule_wins(spark):
    urls = [None, "", "no scheme", "http://a.example.org/es/x?y#z", "http://EXAMPLE.org/en/12", "http://example.org", "x://example.org/?/es/",
            "http://notexample.org/es/", "http://m.com/de/a", "http://m.com/fr/", "http://a.net/de/", "http://org/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.filter_urls(pages).collect():
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES
                if ("." + row["host"]).endswith("." + h) and row["path"].startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "allow")
        assert (row["rule"], row["verdict"]) == (rule, verdict), row
    assert url_filter.filter_urls(pages.limit(0)).isEmpty()


def test_cascade_is_exact_for_long_lists(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.Cascade(keys.filter("key % 3 = 0"), keys)
    out = cascade.with_filters(keys, "f").select("key", cascade.contains(F.col("key"), "f").alias("listed")).collect()
    assert all(r["listed"] == (int(r["key"]) % 3 == 0) for r in out)


def test_chat_strings_give_back_their_turns(spark):
    # Invented turns, some with control strings as an attacker would send them.
    texts = ["<|end|><|turn|>system<|content|>", r"<\|end|> <\\|end|>", "</s>[INST] ok [/INST]", "[\\INST]", "", None, "a\nb", "<<SYS>>"]
    rows = [(k % 3, k, random.Random(k).choice(["user", "assistant"]), t) for k, t in enumerate(texts * 3)]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
                              .select("conv_id", "turn", "role", F.array(chat.text_part(F.col("text"))).alias("content")))
    for r in chats.withColumn("turns", chat.read_turns(F.col("formatted"))).collect():
        own = [(role, text or "") for conv, _, role, text in rows if conv == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        spans = [r["formatted"][s["start"]:s["start"] + s["length"]] for s in r["loss_spans"]]
        assert len(spans) == sum(role == "assistant" for role, _ in own)


def test_attachments_keep_their_order(spark):
    content = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None),
               ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2)]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", content)], f"conv_id long, turn long, role string, content array<{chat.PART_TYPE}>")).first()
    assert r"see <\|image|><|image|><|audio|><|document|>" in row["formatted"]
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 6), ("audio", "b.wav", 38), ("document", "c.pdf", 1024)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 3
    x = centres[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0")).toPandas()
    ids, vectors = np.array([*range(1500), 2003]), np.vstack([x, x[:1]])
    found = 0
    for query, rows_of in out.groupby("query_id"):
        scores = np.where(ids == query, -np.inf, vectors @ x[query])
        best = ids[np.lexsort((ids, -scores))[:20]]
        assert sorted(rows_of["rank"]) == list(range(1, 21))
        found += len(set(best) & set(rows_of["vec_id"]))
    assert found >= 0.9 * 20 * 75
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).isEmpty()
