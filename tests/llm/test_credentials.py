"""Test secret scanning against reference regex rules and hand-labeled code. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from jobtrail.llm import jobs
from jobtrail.llm.credentials import find_secrets, scan
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, write_corpus

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

SECRET_LITERAL_CASES = {
    'db_pass = "f@ke!Value1"': ["f@ke!Value1"],
    '{"clientSecretValue": "f@ke!Value1", "user": "n0t-Secret"}': ["f@ke!Value1"],
    "auth:\n  private_key: f@ke!Value1\n  key_file: f@ke!Value2": ["f@ke!Value1"],
    "export ACCESS_KEY=fakeValue1": ["fakeValue1"],
    'PASSPHRASE: str = """two Fake\nlines 1"""': ["two Fake\nlines 1"],
    "$conf['pwd'] = 'f@ke!Value1'; $a = ['credentials' => 'f@ke!Value2'];": [
        "f@ke!Value1",
        "f@ke!Value2",
    ],
    "<password>f@ke!Value1</password><add key='ApiKey' value='f@ke!Value2'/>": [
        "f@ke!Value1",
        "f@ke!Value2",
    ],
    "- name: DB_PASSWORD\n  value: f@ke!Value1": ["f@ke!Value1"],
    'c.setPassword("f@ke!Value1"); m.put("auth.token", "f@ke!Value2")': [
        "f@ke!Value1",
        "f@ke!Value2",
    ],
    '#define WIFI_PASS "f@ke!Value1"': ["f@ke!Value1"],
    'url = "db://ana:fake!Value1@host.invalid"; c = "Server=db;Pwd=f@ke!Value2;"': [
        "fake!Value1",
        "f@ke!Value2",
    ],
    'a = "f@ke"\nother = "n0t-Secret"\nb = a + "Value1"\nself.pwd = b': [
        "f@ke",
        "Value1",
    ],
    'PART=f@ke!Value1\nDB_PASS="${PART}"': ["f@ke!Value1"],
    'a = "f@ke!Value1"\na = "f@ke!Value2"\nlogin(pwd=a)': ["f@ke!Value2"],
    'pwd = read_pwd()\npwd = os.environ["PWD"]\npwd = args.givenPwd\nif pwd == "f@ke!Value1": pass': [],
    'pwd = "<your password>"\npwd = "${FROM_VAULT}"\npwd = "********"\npublic_key = "f@ke!Value1"': [],
    "The key: Nobody knows it. Mountain pass: closed": [],
    'token = "fakeValue1"': [],
}


@pytest.mark.parametrize("code", SECRET_LITERAL_CASES)
def test_detects_literals_assigned_to_credential_names(code):
    assert [
        code[span.start : span.end] for span in scan(code) if span.kind == "literal"
    ] == SECRET_LITERAL_CASES[code]


@pytest.mark.parametrize(
    "unit",
    ["a=", "a = a + a\n", 'a = a + "x"\n', "z", "a-", '="', "a=`", "://a:", "(", "a:("],
)
def test_repetitive_input_avoids_quadratic_runtime(unit):
    assert scan("x=1\n" + unit * 30_000) == []


def test_secret_report_matches_reference_rules(spark, tmp_path):
    rng = random.Random(7)
    parts = [
        *" \"':=\n\U0001f600",
        "Token",
        "API_key=",
        "\N{LATIN SMALL LETTER LONG S}ecret=",
    ]
    parts += ["AKIA", "0" * 9, "af" * 6]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)] + EDGE_CASE_TEXTS
    report_df = jobs.secret_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, (_, *counts, digest, reported_spans) in zip(
        texts, to_sorted_tuples(report_df), strict=True
    ):
        reference_matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected = [span for _, _, span in reference_matches]
        assert counts == [
            sum(rule_index == i for _, rule_index, _ in reference_matches)
            for i in range(3)
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in expected
        ] == expected


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    documents = make_df(spark, "documents", [(None, "token=fake12")] * 2).withColumn(
        "secrets", lit(0)
    )
    assert [row.secrets for row in find_secrets(documents).collect()] == [
        [("assign", 0, 12, 1.0)]
    ] * 2
