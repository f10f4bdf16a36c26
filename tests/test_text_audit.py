import re

import pytest

from foldsafe.plans import text_audit as ta

from .conftest import assert_same_rows, sf_dir

# Every credential below is made up for this test.
DOCS = [
    (1, "plain line\napi_key = 'abcdef'\r\nno secret here"),
    (2, "KGAT_abc123 and password=\"hunter22\"\rsecond\r\nPASSWORD   =   'short'"),
    (3, "Api-Key='12345'\nSECRET=\"with'quote\"\nsecret=\t\"longenough\""),
    (4, ""),
    (5, None),
    (6, "kgat_lower only\nKGAT_ \nKGAT_Z"),
    (7, "apikey =\"sixsix\"\n\npassword= 'x y z w v'"),
]


def by_hand(docs):
    ws = "[ \t\n\x0b\f\r]*"
    assign = re.compile(r"(?i)(api_key|api-key|apikey|password|secret)" + ws + "=" + ws + r"""("[^"']{6,}"|'[^"']{6,}')""")
    token = re.compile(r"KGAT_[A-Za-z0-9]+")
    out = []
    for doc_id, text in docs:
        if not text:
            continue
        for i, line in enumerate(re.split(r"\r\n|\r|\n", text), start=1):
            if token.search(line):
                out.append((doc_id, i, "token"))
            elif assign.search(line):
                out.append((doc_id, i, "assignment"))
    return sorted(out)


def test_scan_matches_plain_python(spark):
    df = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in ta.secret_lines(df).collect())
    assert got == by_hand(DOCS)
    assert (2, 1, "token") in got and (1, 2, "assignment") in got and (2, 3, "assignment") not in got


def test_output_never_holds_text(spark):
    df = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    assert ta.secret_lines(df).columns == ["doc_id", "line", "kind"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(ta.scan_secrets(spark, root), ta.SCAN_SECRETS_SQL, root, ["doc_id", "line"])
