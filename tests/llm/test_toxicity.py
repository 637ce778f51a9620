import random
import zlib

from propensia.llm import toxicity

SYLLABLES = "ba ne ti ro ku sel mar den fo li".split()
RUDE = ["grubnak", "zorvexed", "plimfool"]  # made up for the test


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(30, 200))]
        if i % 4 == 0:
            for _ in range(len(words) // 25 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, ""), (5002, "\ud83d\ude00" * 3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows] + [(5000, 1), (5001, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    out = {r["doc_id"]: r for r in toxicity.scored(docs, model).withColumn("held_out", toxicity.held_out(docs["doc_id"])).collect()}
    assert len(out) == 903 and all(0 <= r["score"] <= 1 for r in out.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in out.items())
    right = [(out[i]["score"] >= toxicity.THRESHOLD) == bool(k) for i, _, k in rows if out[i]["held_out"]]
    assert sum(right) / len(right) > 0.97
    assert max(out[i]["score"] for i in (5000, 5001)) < toxicity.THRESHOLD


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.scored(docs, toxicity.fit_toxicity(docs, labels)).collect()] == [0, 0]
    assert toxicity.scored(docs.limit(0), toxicity.fit(["x"], [1])).count() == 0
