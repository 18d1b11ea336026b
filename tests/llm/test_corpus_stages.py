"""Each stage of the corpus pipeline on rows that could be lost, changed or mixed up."""

from random import Random
from string import ascii_letters, digits

import pytest

import corpus_pipeline
from reelwise.llm.secret_scan import secret_spans

PICK = Random(8)
WORDS = ("river bank stone light garden winter music paper market train window story summer dinner "
         "bridge letter friend morning island kitchen teacher picture village harbour").split()

#: Names that the operators use themselves, and one with a dot.
CLASHING = ["kept", "words", "ones", "twos", "lines", "windows", "placed", "starts", "n_words", "items",
            "hits", "row_of_doc", "key", "document", "fingerprint", "component_id", "secrets", "a.b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 1, 0)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(WORDS[:12]))], "item_id STRING, text STRING").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark):
    # made-up documents: two texts under one id, two without an id, and one that comes three times
    texts = [" ".join(PICK.choices(WORDS, k=60)) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (4, texts[4]),
            (5, texts[4]), (5, texts[4]), (6, texts[5]), (7, None), (8, "")]
    columns = ", ".join(f"`{name}` STRING" for name in CLASHING)
    return spark.createDataFrame(
        [(doc_id, text, *[f"own {name}" for name in CLASHING]) for doc_id, text in rows],
        f"doc_id BIGINT, text STRING, {columns}")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_rows_and_columns(spark, tables, documents, name, stage):
    found = stage(spark, documents, tables)
    assert found.columns == documents.columns
    rows = found.collect()
    assert all(row[2:] == tuple(f"own {column}" for column in CLASHING) for row in rows)
    kept = sorted((row.doc_id or 0, row.text or "") for row in rows)
    given = sorted((row.doc_id or 0, row.text or "") for row in documents.collect())
    if name == "quality rules":
        assert kept == [row for row in given if row[1]]
    elif name == "SimHash near-dedup":
        copies = [row for row in given if row[0] == 5 or row == (8, "")]
        assert kept == [row for row in given if row not in copies]
    else:
        assert kept == given
    assert stage(spark, documents.filter("doc_id < 0"), tables).count() == 0


def test_titles_dates_and_paths_are_no_secrets_but_random_keys_are():
    # made-up titles as they stand in addresses, and made-up keys
    titles = ["-".join([*PICK.choices(WORDS, k=3), str(PICK.randrange(1990, 2030)),
                        *PICK.choices(WORDS, k=3)]) for _ in range(2000)]
    titles += ["world-cup-2022-final-match-report", "/2023/11/05/storm_hits_q3_results_10th_time"]
    keys = ["".join(PICK.choices(ascii_letters + digits + "_-", k=32)) for _ in range(2000)]
    assert sum(bool(secret_spans(title.encode())) for title in titles) < 20
    assert sum(bool(secret_spans(key.encode())) for key in keys) >= 1960
