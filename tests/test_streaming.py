import glob
import os
import tempfile

from pyspark.sql import functions as F

from foldsafe.streaming import archive

from .conftest import assert_same_rows, sf_dir

KEY = ["task", "model", "seed", "split", "id"]


def _split_source(spark, root, parts):
    """Copy the score table into several files by a hash of score_id, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="scores-src-")
    df = spark.read.parquet(f"{root}/model_scores.parquet")
    df.repartition(parts, F.xxhash64("score_id")).write.mode("overwrite").parquet(f"{src}/all")
    files = sorted(glob.glob(f"{src}/all/*.parquet"))
    return src, files


def test_single_run_matches_sql(spark):
    root = sf_dir("odd")
    out = tempfile.mkdtemp(prefix="archive-") + "/run"
    assert_same_rows(archive.resume_score_archive(spark, root, out_dir=out), archive.RESUME_SCORE_ARCHIVE_SQL, root, KEY)


def test_restart_in_the_middle_gives_same_result(spark):
    root = sf_dir("odd")
    src, files = _split_source(spark, root, 6)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="archive-") + "/run"
    # First run sees half of the files, two per batch.
    for f in files[:3]:
        os.link(f, f"{inbox}/{os.path.basename(f)}")
    archive.start_ingest(spark, inbox, out, files_per_batch=2).awaitTermination()
    # Simulate a stop after the last batch wrote but before it committed: the batch is replayed.
    commits = sorted(glob.glob(f"{out}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for f in files[3:]:
        os.link(f, f"{inbox}/{os.path.basename(f)}")
    archive.start_ingest(spark, inbox, out, files_per_batch=2).awaitTermination()
    assert_same_rows(archive.read_current(spark, out), archive.RESUME_SCORE_ARCHIVE_SQL, root, KEY)
