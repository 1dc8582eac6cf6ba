import pytest

from quarry.llm import secrets


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.fit_forest(secrets.seed_findings(spark))


def test_short_and_signed_passwords_are_marked(documents, forest):
    # All credentials here are made up for the test.
    cases = {
        "password=Xk9#mQ2v and on": "password=<secret> and on",
        "login with password: tR7!pw$Zq4, then go": "login with password: <secret>, then go",
        "{'passwd': 'g@7Lq!x2 Vb'}": "{'passwd': '<secret>'}",
        'secret = "9f86d081884c7d65@9a2feaa0c55ad015$a3bf4f1b"': 'secret = "<secret>"',
        "enter your password: the river is near": None,
        "password=${STATION} and token: required": None,
    }
    docs = documents(list(cases))
    cleaned = {r.doc_id: r.text for r in secrets.redact(docs, secrets.find_secrets(docs, forest)).collect()}
    assert [cleaned[i] for i in range(len(cases))] == [after or before for before, after in cases.items()]
