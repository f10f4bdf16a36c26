from foldsafe.operators.encoders import fold_local_encodings


def test_repeated_rows_keep_their_encodings(spark):
    rows = spark.createDataFrame(
        [(1, "train", 0, 0, 1, "a"), (2, "train", 1, 0, 1, "a"), (2, "train", 1, 0, 1, "a"), (3, "train", 1, 1, 0, "b")],
        "id bigint, split string, fold int, _inner int, label int, c string")
    out = fold_local_encodings(rows, ["c"], 2, kin=2, m=1.0).collect()
    assert sorted((r.id, r.c_freq[0]) for r in out) == [(1, 2 / 3), (2, 2 / 3), (2, 2 / 3), (3, 1 / 3)]
