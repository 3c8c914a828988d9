"""Vector searches against brute force, and chat records of several layouts. All rows are made up."""

import json

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.box_search import largest_products
from tidemark.llm.chat_format import format_chats, read_chats
from tidemark.llm.vantage_search import nearest_by_cosine


def made_vectors():
    rng = np.random.default_rng(3)
    found = rng.normal(size=(600, 8)).astype("f4")
    found[100:140] = found[7]
    return found


def best(scores, ids, own):
    order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != own)[:5]
    return [i for _, i in order]


def test_exact_searches_equal_brute_force(spark):
    vectors = made_vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (650, [None] * 8), (700, [float("nan")] * 8), (750, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asks = F.col("vec_id") % 50 == 0
    whole = np.floor(256 * vectors.astype(float))
    products, near = {}, {}
    for r in largest_products(df, asks).orderBy("query_id", "rank").collect():
        products.setdefault(r["query_id"], []).append(r["id"])
    for r in nearest_by_cosine(df, asks, factor=1.0).orderBy("query_id", "rank").collect():
        near.setdefault(r["query_id"], []).append(r["id"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for q in range(0, 600, 50):
        assert products[q] == best(whole @ whole[q], range(600), q)
        assert near[q] == best((unit @ unit[q]).round(12), range(600), q)
    assert products.keys() == near.keys() == set(range(0, 600, 50))


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}], "id": 4},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]},
        {"instruction": "hi", "input": "", "output": "ho"},
        {"prompt": "hi", "completion": "ho"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "no json"), (9, '{"other": 1}'), (10, '{"messages": []}')]
    back = {r["conv_id"]: r for r in read_chats(format_chats(spark.createDataFrame(rows, "conv_id long, record string"))).collect()}
    assert all([tuple(t) for t in back[i]["turns"]] == [("user", "hi"), ("assistant", "ho")] and back[i]["loss_text"] == "ho" for i in range(4))
    assert [back[i]["formatted"] for i in (7, 8, 9, 10)] == [None, None, None, ""]
