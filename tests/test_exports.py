"""JSON lines round trip: parsing each line gives back the exact document."""

from __future__ import annotations

import json
import tempfile

from gitloom.operators import documents as docs
from gitloom.sinks import json_lines
from gitloom.sources.tables import schema
from builders import commit, hexid


def test_commit_documents_round_trip(spark):
    repo = hexid("r")
    rows = [
        commit(repo, hexid("a"), [], 0, message="line\r\n\ttab \x01 ctl \u00e9 \U0001F600 \"q\" \\"),
        commit(repo, hexid("b"), [hexid("a")], 5, message=None),
    ]
    gc = spark.createDataFrame(rows, schema("git_commits"))
    out = tempfile.mkdtemp(prefix="gitloom-json-") + "/docs"
    source = docs.commit_documents(gc)
    json_lines.write_documents(source, "commit", out)
    back = {r.id: r for r in json_lines.read_documents(spark, out).collect()}
    assert set(back) == {hexid("a"), hexid("b")}
    for row in source.collect():
        parsed = json.loads(back[row.id].json)
        assert back[row.id].doc_type == "commit"
        assert parsed["message"] == row.message
        assert "message" in parsed and set(parsed) == set(source.columns)
        assert parsed["parents"] == [{"id": p.id} for p in row.parents]
        assert parsed["author"] == {"name": row.author.name, "email": row.author.email}


def test_file_export_job_reads_back(spark, tiny):
    from gitloom.plans import documents

    out = documents.export_file_documents_json(spark, tiny)
    store = documents.upsert_file_docs(spark, tiny)
    assert out.count() == store.count()
    texts = {(r.repo_id, r.id): r.text for r in store.collect()}
    for r in out.collect():
        parsed = json.loads(r.json)
        assert parsed["text"] == texts[(r.repo_id, r.id)]
        assert parsed["keywords"] is None and "changed_date" in parsed
