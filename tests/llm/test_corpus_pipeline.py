"""The whole corpus pipeline on documents made up for the test: every stage drops what it has to, and nothing else."""

import random

import corpus_pipeline


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    rng = random.Random(6)
    letters = {"aa": "abcdef", "bb": "uvwxyz"}

    def text(lang, n=60):
        return " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(n))

    rows = [(i, text(lang := ("aa", "bb")[i % 2]), lang, "large" if i % 4 else "small", 0) for i in range(300)]
    copied, near, question = rows[8][1], rows[12][1].split(), text("aa", 20)
    near[30] = "changed"
    rows += [(900, copied + " ", "aa", "large", 0),  # a copy that stays, having more characters
             (901, " ".join(near), "aa", "large", 0), (902, text("aa") + " " + question + " " + text("aa"), "aa", "large", 0),
             (903, "12 !?", None, "large", 0), (904, None, None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = {r.doc_id for r in docs.collect()}, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = before - {r.doc_id for r in docs.collect()}
    assert kept["language"] >= {903, 904} and len(kept["language"]) <= 5
    assert kept["exact_dedup"] == {8}
    assert len(kept["near_dedup"] & {12, 901}) == 1 == len(kept["near_dedup"])
    assert kept["decontamination"] == {902}
    clean = {r.doc_id for r in docs.collect()}
    mix = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert set(mix) <= clean and len(mix) > 1.2 * len(clean)  # the mix has one and a half times the words
