"""Near duplicates among texts that share all their bands."""

from roadgauge.llm import near_duplicates


def test_pairs_unlike_the_central_text_are_found(spark, monkeypatch):
    same = list(range(2 * near_duplicates.BANDS))
    monkeypatch.setattr(near_duplicates.Sampler, "keys", lambda self, found, weights: same)
    texts = []
    for i in range(40):
        words = [f"own{i}x{k}" for k in range(100)]
        texts += [" ".join(words), " ".join([*words[:-1], "near"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == {i: i // 2 * 2 for i in range(80)}
