from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    # A made-up word stands in for an insult.
    toxic = [
        (n, f"{generate_text(n, 20)}grumbwick {generate_text(n + 500, 20)}")
        for n in range(20)
    ]
    clean = [(n, generate_text(n, 60)) for n in range(20, 100)]
    duplicates = [
        (100, generate_text(100, 2000)),
        (101, generate_text(100, 2000).replace("ka", "KA")),
    ]
    passage = generate_text(102, 51)
    overlapping = [
        (102, f"Before it:{passage}"),
        (103, f"{passage}(after it)"),
        (104, passage[20:]),
    ]
    rows = [
        (*row, f"source {n % 3}")
        for n, row in enumerate(toxic + clean + duplicates + overlapping)
    ]
    docs = documents(
        spark, rows + [(*row, None) for row in EDGE_CASE_ROWS], clashing=True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(5, 90)], ["doc_id", "toxic"]
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs[name] = [(row.doc_id, row.text) for row in input_df.collect()]
            return stage(spark, input_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    _, non_toxic, deduplicated, without_repeats, mixed = stage_inputs.values()

    assert Counter(non_toxic) == Counter(
        clean + duplicates + overlapping + EDGE_CASE_ROWS
    )
    assert (
        set(deduplicated) >= {*clean, duplicates[0]}
        and duplicates[1] not in deduplicated
    )
    assert set(without_repeats) - set(deduplicated) == {
        (102, "Before it:"),
        (103, "(after it)"),
    }
    assert set(deduplicated) - set(without_repeats) == set(overlapping)
    assert set(mixed) < set(without_repeats) and max(Counter(mixed).values()) == 3
    first_chunk_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert first_chunk_counts == Counter(doc_id for doc_id, _ in mixed)
