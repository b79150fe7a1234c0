"""Whole private keys and logins in URLs. All keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest

from shopstream.llm.secret_scan import REDACTED, RULES, find_secrets, redact_secrets

BASE64 = string.ascii_letters + string.digits + "+/"
LINES = ["".join(random.Random(i).choices(BASE64, k=64)) for i in range(20)] + ["Zm9vYmFy=="]
BODY = "\n".join(LINES)
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
PGP = "-----{} PGP PRIVATE KEY BLOCK-----"
SECRETS = {
    "whole": f"{BEGIN}\n{BODY}\n{END}",
    "encrypted": f"{BEGIN}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n{BODY}\n{END}",
    "armoured": f"{PGP.format('BEGIN')}\nVersion: 1\n\n{BODY}\n=ab1C\n{PGP.format('END')}",
    "escaped": f"{BEGIN}\\n" + "\\n".join(LINES) + f"\\n{END}",
    "without an end": f"{BEGIN}\n{BODY}",
    "encrypted without an end": f"{BEGIN}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n{BODY}",
    "without a start": f"{BODY}\n{END}",
    "no user": "redis://:hunter2hunter2@",
    "long password": f"https://someone:{'x1' * 60}@",
    "colon in the password": "https://someone:one:two@",
}


@pytest.mark.parametrize("name", SECRETS)
def test_the_whole_secret_is_found(name):
    text = f"Words before.\n{SECRETS[name]}\nWords after it."
    spans = {(start, end) for start, i, end in find_secrets(pa.array([text]), RULES)[0] if RULES[i].kind in ("private_key", "url_login")}
    assert {text[start:end] for start, end in spans} == {SECRETS[name]}


def test_no_line_of_a_key_stays(spark):
    table = spark.createDataFrame([(1, f"a\n{SECRETS['whole']}\nb\n{SECRETS['without an end']}\n\nThe rest stays.")], "doc_id long, text string")
    assert redact_secrets(table).first()["text"] == f"a\n{REDACTED}\nb\n{REDACTED}\n\nThe rest stays."
