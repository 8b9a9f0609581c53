import random

import corpus_pipeline


def test_each_stage_takes_its_own_documents(spark, scratch):
    rng = random.Random(9)
    letters = "etaoinshrdlu"
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(800)]
    prose = lambda n=60: " ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(n // 12))
    # all texts, insults and labels are made up for this test
    good = [prose() for _ in range(400)]
    junk = [" | ".join(rng.choices(vocabulary, k=60)) + " $$$" for _ in range(120)]
    toxic = [f"{prose(36)} You are a {rng.choice(['blockhead', 'nitwit'])}. {prose(24)}" for _ in range(120)]
    exam = prose(24)
    copies = [good[0], good[0].replace(".", ". And", 1)]
    leaked = [prose(36) + " " + exam + " " + prose(36)]
    texts = good + junk + toxic + copies + leaked
    documents = [(i, t, "en", "made-up", len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(not 400 <= i < 520), int(520 <= i < 640)) for i in range(640)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert packed == set(range(400))
