"""Long secrets and the key itself do not leak. All credentials here are made up for the test."""

import pytest

from apothecary.llm import pseudonyms, shared_tables


def test_secrets_and_mail_names_of_any_length_are_replaced_whole(spark, capsys):
    secret, name = "Zq9" * 170, "longname." * 12 + "x"
    rows = [(1, f"token = {secret}. Next"), (2, f"token={secret}"), (3, f"Write to {name}@example.org."), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    changed = pseudonyms.pseudonymised(table, "made-up-master-key")
    got = {r.doc_id: r for r in changed.collect()}
    assert "Zq9" not in got[1].text + got[2].text and "longname" not in got[3].text
    assert got[1].text.endswith(". Next") and len(got[1].text) == len(rows[0][1])
    assert got[1].text.split(" = ")[1].removesuffix(". Next") == got[2].text.removeprefix("token=")
    assert [got[i].n_pseudonyms for i in (1, 2, 3, 4)] == [1, 1, 1, 0]
    changed.explain("extended")
    assert "made-up-master-key" not in capsys.readouterr().out


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = {}
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_tables.checkpoint_folder(Session())
