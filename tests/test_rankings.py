"""Ranking CSV records and the star replay agree with brute-force versions.

The brute-force CSV reader below walks the text one character at a time, independently
of the parser the library ships to executors.
"""

import datetime as dt
import re
from collections import defaultdict

import pytest

from adoptlens.operators import replay
from adoptlens.operators.replay import SnapshotError
from adoptlens.plans import replay_jobs
from adoptlens.sources.csv_records import RANKING_FIELDS
from tests.compare import duck_rows

PREFIX = "https://repohost.example/"


def split_csv(text):
    """Records of a CSV text: commas split fields, double quotes protect commas, line
    breaks and doubled quotes; a final line break and blank lines add no record."""
    records, fields, field = [], [], []
    quoted = False
    i = 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and text[i + 1:i + 2] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(field))
            field = []
        elif ch in "\r\n":
            if ch == "\r" and text[i + 1:i + 2] == "\n":
                i += 1
            fields.append("".join(field))
            if fields != [""]:
                records.append(fields)
            fields, field = [], []
        else:
            field.append(ch)
        i += 1
    if field or fields:
        fields.append("".join(field))
        records.append(fields)
    return records


def brute_records(files):
    out = set()
    for sha, path, content in files:
        if not (path.startswith("Data/") and path.endswith(".csv")) or content is None:
            continue
        rows = split_csv(content)
        if not rows or "repo_url" not in rows[0]:
            continue
        header = rows[0]
        for ordinal, fields in enumerate(rows[1:], start=1):
            values = []
            for name in RANKING_FIELDS:
                j = header.index(name) if name in header else None
                values.append(fields[j] if j is not None and j < len(fields) else None)
            out.add((sha, path, ordinal, *values))
    return out


def _spark_records(df):
    return {tuple(r) for r in df.collect()}


# Made-up ranking files: reordered columns, quoted commas, doubled quotes, a line break
# inside a description, an empty field, a file without repo_url, a CSV outside Data/.
MADE_UP = [
    ("s1", "Data/ranking-2024-01-01.csv",
     "rank,item,repo_name,repo_url,stars,forks,language,username,issues,last_commit,description\n"
     '1,top,agent,https://repohost.example/acme/agent,120,3,Python,acme,4,2024-01-01,"fast, small"\n'
     '2,top,rag,https://repohost.example/beta/rag,n/a,1,,beta,0,2024-01-01,"says ""hi""\nand more"\n'),
    ("s1", "Data/other.csv",
     "item,stars,repo_url,rank,description,language,repo_name\n"
     "top,7,,3,,Go,thing"),
    ("s1", "Data/notes.csv", "a,b\n1,2\n"),
    ("s1", "README.csv", "rank,repo_url\n1,x\n"),
    ("s2", "Data/ranking-2024-02-01.csv", "rank,repo_url,stars\r\n1,https://repohost.example/acme/agent,130\r\n"),
]


def test_made_up_files(spark):
    archive = spark.createDataFrame(MADE_UP, "sha string, path string, content string")
    got = _spark_records(replay.ranking_records(archive))
    want = brute_records(MADE_UP)
    assert got == want
    assert ("s1", "Data/ranking-2024-01-01.csv", 2, "2", "top", "rag",
            "https://repohost.example/beta/rag", "n/a", "", 'says "hi"\nand more') in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_records(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, files = duck_rows(tables, "SELECT sha, path, content FROM rank_archive")
    got = _spark_records(replay_jobs.ranking_records(spark, tables))
    assert got == brute_records(files)


def brute_replay_stars(tables):
    """month, repo -> (cumulative_stars, new_stars) following the definition step by step."""
    _, revisions = duck_rows(tables, "SELECT seq, sha, authored FROM revision_log "
                                     "WHERE archive = 'stars'")
    _, files = duck_rows(tables, "SELECT sha, path, content FROM rank_archive")
    _, aliases = duck_rows(tables, "SELECT alias, repo FROM aliases")
    mapping = dict(aliases)
    by_sha = defaultdict(dict)
    for sha, path, content in files:
        by_sha[sha][path] = content
    picks = {}
    for seq, sha, authored in revisions:
        label = dt.date(authored.year, authored.month, 1)
        if label >= dt.date(2019, 1, 1) and (label not in picks or seq < picks[label][0]):
            picks[label] = (seq, sha, authored)
    levels = {}
    for label, (_, sha, authored) in picks.items():
        paths = by_sha.get(sha, {})
        wanted = f"Data/ranking-{authored:%Y-%m-%d}.csv"
        if wanted not in paths:
            under = sorted(p for p in paths if p.startswith("Data/") and p.endswith(".csv")
                           and "/" not in p[5:])
            if not under:
                continue
            wanted = under[0]
        rows = split_csv(paths[wanted] or "")
        if not rows or "repo_url" not in rows[0]:
            continue
        header = rows[0]
        iu, js = header.index("repo_url"), header.index("stars")
        for fields in rows[1:]:
            url = fields[iu] if iu < len(fields) else ""
            name = url[len(PREFIX):] if url.startswith(PREFIX) else url
            if name not in mapping:
                continue
            stars = fields[js] if js < len(fields) else ""
            if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", stars):
                raise SnapshotError(f"{label} {name} {stars!r}")
            key = (label, mapping[name])
            levels[key] = max(levels.get(key, 0), int(stars.strip()))
    out, previous = {}, {}
    for month, repo in sorted(levels, key=lambda k: (k[1], k[0])):
        level = levels[(month, repo)]
        out[(month, repo)] = (level, level - previous[repo] if repo in previous else None)
        previous[repo] = level
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_stars(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    try:
        want = brute_replay_stars(tables)
    except SnapshotError:
        with pytest.raises(SnapshotError):
            replay_jobs.replay_stars(spark, tables)
        return
    rows = replay_jobs.replay_stars(spark, tables).collect()
    got = {(r.month, r.repo): (r.cumulative_stars, r.new_stars) for r in rows}
    assert len(got) == len(rows)
    assert got == want
