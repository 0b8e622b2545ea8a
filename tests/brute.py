"""Brute-force versions of the jobs in plain Python and pandas.

Each function reads the Parquet tables directly and computes a job's result row
by row, as the definition states it, so the Spark plans can be compared with an
independent implementation on small inputs.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq

WORD = re.compile(r"[A-Za-z0-9]+")
MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000


def load(root: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{table}.parquet").to_pandas()


def us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def records(root: str) -> pd.DataFrame:
    """One row per (topic, partition, offset): copies are identical rows."""
    df = load(root, "topic_records")
    return df.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def decode(value) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def words_of(value) -> list[str]:
    text = decode(value)
    return [] if text is None else WORD.findall(text)


def batch_ms(ts) -> int:
    t = us(ts)
    return (t - t % MINUTE_US) // 1000


def protobuf_hex(word: str, count: int) -> str:
    def varint(n: int) -> bytes:
        n &= (1 << 64) - 1
        out = bytearray()
        while True:
            b = n & 0x7F
            n >>= 7
            if n:
                out.append(b | 0x80)
            else:
                out.append(b)
                return bytes(out)
    raw = word.encode("utf-8")
    return (b"\x0a" + varint(len(raw)) + raw + b"\x10" + varint(count)).hex().upper()


def java_double(x: float) -> str:
    """Shortest round-trip text of a double as the JVM prints it."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(float(x))
    sign, digits, exponent = Decimal(repr(float(x))).as_tuple()
    power = len(digits) + exponent - 1
    text = "".join(map(str, digits)).rstrip("0") or "0"
    return f"{'-' if sign else ''}{text[0]}.{text[1:] or '0'}E{power}"


def word_count(root: str) -> Counter:
    c = Counter()
    for v in records(root)["value"]:
        c.update(words_of(v))
    return c


def decode_payload(root: str) -> pd.DataFrame:
    r = records(root)
    return pd.DataFrame({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                         "line": [decode(v) for v in r.value]})


def keyword_filter(root: str, keyword: str = "error") -> pd.DataFrame:
    d = decode_payload(root)
    return d[[ln is not None and keyword.lower() in ln.lower() for ln in d.line]]


def duplicate_payloads(root: str) -> pd.DataFrame:
    d = decode_payload(root).dropna(subset=["line"])
    g = d.groupby(["topic", "line"]).size().reset_index(name="records")
    return g[g.records >= 2]


def key_activity(root: str) -> pd.DataFrame:
    r = records(root)
    rows = defaultdict(lambda: [0, set(), 0, None, None])
    for key, topic, value, t in zip(r.key, r.topic, r.value, r.log_append_time):
        k = decode(key)
        e = rows[k]
        e[0] += 1
        e[1].add(topic)
        e[2] += len(words_of(value))
        e[3] = t if e[3] is None or t < e[3] else e[3]
        e[4] = t if e[4] is None or t > e[4] else e[4]
    return pd.DataFrame([(k, e[0], len(e[1]), e[2], e[3], e[4]) for k, e in rows.items()],
                        columns=["key", "records", "topics", "words", "first_append", "last_append"])


def ranges_elements(text):
    """Usable elements of a stored ranges text, or None when unusable as a whole."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if not isinstance(e, dict):
            continue
        t, p, f, u = (e.get(k) for k in ("topic", "partition", "fromOffset", "untilOffset"))
        ints = [x for x in (p, f, u) if isinstance(x, int) and not isinstance(x, bool)]
        if not isinstance(t, str) or len(ints) != 3 or not (-2**31 <= p < 2**31):
            continue
        out.append((t, p, f, u))
    return out


def ledger_ranges(root: str) -> pd.DataFrame:
    ck = load(root, "checkpoints")
    rows = set()
    for bt, text in zip(ck.batch_time, ck.ranges):
        for t, p, f, u in ranges_elements(text) or []:
            rows.add((bt, t, p, f, u))
    return pd.DataFrame(sorted(rows), columns=["batch_time", "topic", "partition", "from_offset", "until_offset"])


def markers(root: str) -> dict:
    cl = load(root, "commit_log")
    return cl.groupby("topic").batch_time.max().to_dict()


def _row_elements(root: str):
    ck = load(root, "checkpoints")
    for bt, topic, text in zip(ck.batch_time, ck.topic, ck.ranges):
        for e in ranges_elements(text) or []:
            yield bt, topic, e


def committed_ranges(root: str) -> pd.DataFrame:
    m = markers(root)
    rows = {(bt, *e) for bt, topic, e in _row_elements(root) if topic in m and bt == m[topic]}
    return pd.DataFrame(sorted(rows), columns=["batch_time", "topic", "partition", "from_offset", "until_offset"])


def resume_offsets(root: str) -> pd.DataFrame:
    m = markers(root)
    best = {}
    for bt, topic, (t, p, f, u) in _row_elements(root):
        if topic in m and bt <= m[topic]:
            best[(t, p)] = max(best.get((t, p), u), u)
    return pd.DataFrame([(t, p, u) for (t, p), u in best.items()], columns=["topic", "partition", "offset"])


def ledger_quarantine(root: str) -> pd.DataFrame:
    ck = load(root, "checkpoints")
    rows = set()
    for fk, bt, topic, text in zip(ck.file_key, ck.batch_time, ck.topic, ck.ranges):
        if text is None:
            rows.add((fk, bt, topic, "null"))
            continue
        try:
            v = json.loads(text)
        except ValueError:
            v = None
        if not isinstance(v, list):
            rows.add((fk, bt, topic, "invalid_json"))
            continue
        if not v:
            rows.add((fk, bt, topic, "empty"))
        parts = [e.get("partition") for e in v if isinstance(e, dict)
                 and isinstance(e.get("partition"), int)]
        if len(parts) != len(set(parts)):
            rows.add((fk, bt, topic, "repeated_partition"))
    return pd.DataFrame(sorted(rows), columns=["file_key", "batch_time", "topic", "reason"])


def ledger_gaps(root: str) -> pd.DataFrame:
    r = ledger_ranges(root)
    out = []
    for (t, p), g in r.groupby(["topic", "partition"]):
        g = g.sort_values(["batch_time", "from_offset", "until_offset"])
        prev = None
        for bt, f, u in zip(g.batch_time, g.from_offset, g.until_offset):
            if prev is not None and f != prev:
                out.append((t, p, bt, prev, f, "gap" if f > prev else "overlap"))
            prev = u
    return pd.DataFrame(out, columns=["topic", "partition", "batch_time", "prev_until", "from_offset", "kind"])


def offset_ledger_json(root: str) -> pd.DataFrame:
    r = records(root)
    r["batch_time"] = [batch_ms(t) for t in r.log_append_time]
    batches = sorted(set(r.batch_time))
    parts = r.groupby(["topic", "partition"]).offset.min().to_dict()
    active = r.groupby(["batch_time", "topic", "partition"]).offset.agg(["min", "max"]).to_dict("index")
    last = {}
    rows = []
    for bt in batches:
        per_topic = defaultdict(list)
        for (t, p), least in sorted(parts.items()):
            if (bt, t, p) in active:
                a = active[(bt, t, p)]
                f, u = int(a["min"]), int(a["max"]) + 1
                last[(t, p)] = u
            else:
                f = u = last.get((t, p), least)
            per_topic[t].append((p, {"topic": t, "partition": int(p), "fromOffset": int(f), "untilOffset": int(u)}))
        for t, items in per_topic.items():
            items.sort(key=lambda x: x[0])
            text = json.dumps([x[1] for x in items], separators=(",", ":"))
            rows.append((f"{bt}_{t}", bt, t, text))
    return pd.DataFrame(rows, columns=["file_key", "batch_time", "topic", "ranges"])


def consumer_lag(root: str) -> pd.DataFrame:
    pos = {(t, p): o for t, p, o in resume_offsets(root).itertuples(index=False)}
    r = records(root)
    out = []
    for (t, p), g in r.groupby(["topic", "partition"]):
        position = pos.get((t, p))
        lag = len(g) if position is None else int((g.offset >= position).sum())
        out.append((t, p, int(g.offset.max()) + 1, position, lag))
    return pd.DataFrame(out, columns=["topic", "partition", "log_end", "position", "lag_records"])


def starting_offsets_json(root: str) -> str:
    topics = load(root, "topics")
    subscribed = set(topics[topics.subscribed].topic)
    r = load(root, "topic_records")
    pos = {(t, p): o for t, p, o in resume_offsets(root).itertuples(index=False)}
    obj = {}
    for t in sorted(set(r.topic) & subscribed):
        ps = sorted(set(r[r.topic == t].partition))
        obj[t] = {str(p): int(pos.get((t, p), -2)) for p in ps}
    return json.dumps(obj, separators=(",", ":"))


def offset_lines_import(root: str) -> pd.DataFrame:
    lines = load(root, "offset_lines")

    def num(s, bits):
        if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -2**(bits - 1) <= v < 2**(bits - 1) else None

    out = []
    for ln in lines.line:
        f = ln.split(":")
        out.append((ln, f[0], num(f[1] if len(f) > 1 else None, 32), num(f[3] if len(f) > 3 else None, 64)))
    return pd.DataFrame(out, columns=["line", "topic", "partition", "offset"])


def stored_latest(root: str) -> dict:
    s = load(root, "stored_words").drop_duplicates()
    best = {}
    for row in s.itertuples(index=False):
        k = (row.batch_time, row.written_at, row.count)
        if row.word not in best or k > best[row.word][0]:
            best[row.word] = (k, row)
    return {w: v[1] for w, v in best.items()}


def batch_counts(r: pd.DataFrame) -> dict:
    counts = defaultdict(Counter)
    for v, t in zip(r.value, r.log_append_time):
        counts[batch_ms(t)].update(words_of(v))
    return counts


def upsert(stored: dict, counts: dict) -> pd.DataFrame:
    state = {w: (row.batch_time, 0, row.count) for w, row in stored.items()}
    for bt, c in counts.items():
        for w, n in c.items():
            if w not in state or (bt, 1) > state[w][:2]:
                state[w] = (bt, 1, n)
    return pd.DataFrame([(w, v[2], v[0]) for w, v in state.items()], columns=["word", "count", "batch_time"])


def keyed_upsert(root: str) -> pd.DataFrame:
    return upsert(stored_latest(root), batch_counts(records(root)))


def stream_word_store(root: str) -> pd.DataFrame:
    topics = load(root, "topics")
    r = records(root)
    r = r[r.topic.isin(set(topics[topics.subscribed].topic))]
    out = upsert({}, batch_counts(r))
    out["record_hex"] = [protobuf_hex(w, c) for w, c in zip(out.word, out["count"])]
    out["record_json"] = [json.dumps({"word": w, "count": int(c)}, separators=(",", ":"))
                          for w, c in zip(out.word, out["count"])]
    out["record_key"] = ["./output/word_" + w for w in out.word]
    return out


def stream_resume_word_store(root: str) -> pd.DataFrame:
    pos = {(t, p): o for t, p, o in resume_offsets(root).itertuples(index=False)}
    r = records(root)
    keep = [pos.get((t, p)) is None or o >= pos[(t, p)] for t, p, o in zip(r.topic, r.partition, r.offset)]
    return upsert(stored_latest(root), batch_counts(r[keep]))


def _json_agrees(text: str, word: str, count: int) -> bool:
    try:
        j = json.loads(text)
    except ValueError:
        return False
    if not isinstance(j, dict):
        return False
    w = j["word"] if "word" in j else j.get("word_")
    c = j["count"] if "count" in j else j.get("count_")
    return w == word and isinstance(c, int) and not isinstance(c, bool) and c == count


def store_record_check(root: str) -> pd.DataFrame:
    s = load(root, "stored_words").drop_duplicates()
    out = []
    for row in s.itertuples(index=False):
        problems = []
        if row.record is None:
            problems.append("record_missing")
        elif bytes(row.record).hex().upper() != protobuf_hex(row.word, int(row.count)):
            problems.append("record_mismatch")
        if row.record_json is None:
            problems.append("json_missing")
        elif not _json_agrees(row.record_json, row.word, int(row.count)):
            problems.append("json_mismatch")
        out += [(row.word, row.batch_time, row.written_at, p) for p in problems]
    return pd.DataFrame(out, columns=["word", "batch_time", "written_at", "problem"])


def batch_totals(root: str) -> pd.DataFrame:
    r = records(root)
    r["batch_time"] = [batch_ms(t) for t in r.log_append_time]
    out = []
    for bt, g in r.groupby("batch_time"):
        c = Counter()
        for v in g.value:
            c.update(words_of(v))
        out.append((bt, len(g), int(g.value.isna().sum()), sum(c.values()), len(c)))
    return pd.DataFrame(out, columns=["batch_time", "records", "null_values", "words", "distinct_words"])


def top_k(counts: Counter, k: int):
    ordered = sorted(counts.values(), reverse=True)
    if not ordered:
        return []
    kth = ordered[min(k, len(ordered)) - 1]
    return [(w, c, 1 + sum(1 for x in ordered if x > c)) for w, c in counts.items() if c >= kth]


def top_words_per_batch(root: str, k: int = 5) -> pd.DataFrame:
    out = []
    for bt, c in batch_counts(records(root)).items():
        out += [(bt, w, n, rank) for w, n, rank in top_k(c, k)]
    return pd.DataFrame(out, columns=["batch_time", "word", "count", "rank"])


def hourly_top_words(root: str, k: int = 10) -> pd.DataFrame:
    r = records(root)
    per = defaultdict(Counter)
    for v, t in zip(r.value, r.log_append_time):
        h = us(t) - us(t) % HOUR_US
        per[h].update(words_of(v))
    out = []
    for h, c in per.items():
        out += [(pd.Timestamp(h, unit="us"), w, n, rank) for w, n, rank in top_k(c, k)]
    return pd.DataFrame(out, columns=["hour_start", "word", "count", "rank"])


def keyword_hits_per_batch(root: str, keyword: str = "error") -> pd.DataFrame:
    r = records(root)
    c = Counter()
    for v, t, topic in zip(r.value, r.log_append_time, r.topic):
        ln = decode(v)
        if ln is not None and keyword in ln.lower():
            c[(batch_ms(t), topic)] += 1
    return pd.DataFrame([(bt, t, n) for (bt, t), n in c.items()], columns=["batch_time", "topic", "hits"])


def word_first_last_seen(root: str) -> pd.DataFrame:
    seen = defaultdict(list)
    for bt, c in batch_counts(records(root)).items():
        for w in c:
            seen[w].append(bt)
    return pd.DataFrame([(w, min(b), max(b), len(b)) for w, b in seen.items()],
                        columns=["word", "first_batch_time", "last_batch_time", "batches"])


def running_word_totals(root: str) -> pd.DataFrame:
    total, last = Counter(), {}
    for bt, c in batch_counts(records(root)).items():
        total.update(c)
        for w in c:
            last[w] = max(last.get(w, bt), bt)
    return pd.DataFrame([(w, n, last[w]) for w, n in total.items()], columns=["word", "total", "last_batch_time"])


def event_time_word_count(root: str, delay_us: int = 600_000_000) -> pd.DataFrame:
    r = records(root)
    r["batch_time"] = [batch_ms(t) for t in r.log_append_time]
    r["ts_us"] = [us(t) for t in r.timestamp]
    counts = Counter()
    seen_max = None
    for bt, g in sorted(r.groupby("batch_time"), key=lambda x: x[0]):
        wm = None if seen_max is None else seen_max - delay_us
        for v, t in zip(g.value, g.ts_us):
            if wm is not None and t <= wm:
                continue
            h = t - t % HOUR_US
            for w in words_of(v):
                counts[(h, w)] += 1
        m = int(g.ts_us.max())
        seen_max = m if seen_max is None else max(seen_max, m)
    return pd.DataFrame([(pd.Timestamp(h, unit="us"), w, n) for (h, w), n in counts.items()],
                        columns=["window_start", "word", "count"])


def file_word_store(root: str) -> pd.DataFrame:
    lines = load(root, "file_lines")
    c = Counter()
    for ln in lines.line:
        c.update(WORD.findall(ln))
    rows = []
    for w, n in c.items():
        key = "folder/readme_" + w
        rows.append((w, n, key, protobuf_hex(w, n), key + ".txt",
                     json.dumps({"word": w, "count": n}, separators=(",", ":"))))
    return pd.DataFrame(rows, columns=["word", "count", "record_key", "record_hex", "json_key", "record_json"])


def file_stream_word_store(root: str) -> pd.DataFrame:
    lines = load(root, "file_lines")
    files = lines.groupby("path").file_time.first().reset_index()
    files = files.sort_values(["file_time", "path"], key=lambda s: s if s.name == "file_time" else s.map(lambda x: x.encode()))
    state = {}
    for path in files.path:
        c = Counter()
        for ln in lines[lines.path == path].line:
            c.update(WORD.findall(ln))
        for w, n in c.items():
            state[w] = (n, path)
    return pd.DataFrame([(w, n, p) for w, (n, p) in state.items()], columns=["word", "count", "path"])


def topic_source(root: str) -> pd.DataFrame:
    topics = load(root, "topics")
    d = decode_payload(root)
    return d[d.topic.isin(set(topics[topics.subscribed].topic))]


def topic_source_resume(root: str) -> pd.DataFrame:
    pos = {(t, p): o for t, p, o in resume_offsets(root).itertuples(index=False)}
    d = decode_payload(root)
    keep = [pos.get((t, p)) is None or o >= pos[(t, p)] for t, p, o in zip(d.topic, d.partition, d.offset)]
    return d[keep]


def committed_range_lines(root: str) -> pd.DataFrame:
    r = committed_ranges(root)
    return pd.DataFrame({"line": [f"{t}:{p}:{f}:{u}" for t, p, f, u in
                                  zip(r.topic, r.partition, r.from_offset, r.until_offset)]})


def ledger_coverage(root: str) -> pd.DataFrame:
    m = markers(root)
    committed = {e for bt, topic, e in _row_elements(root) if topic in m and bt <= m[topic] and e[2] < e[3]}
    r = records(root)
    out = []
    for t, p, position in resume_offsets(root).itertuples(index=False):
        offsets = r[(r.topic == t) & (r.partition == p) & (r.offset < position)].offset
        spans = [(f, u) for tt, pp, f, u in committed if (tt, pp) == (t, p)]
        lost = [o for o in offsets if not any(f <= o < u for f, u in spans)]
        out.append((t, p, position, len(offsets), len(lost), min(lost) if lost else None,
                    max(lost) if lost else None))
    return pd.DataFrame(out, columns=["topic", "partition", "position", "records_below", "uncovered",
                                      "first_uncovered", "last_uncovered"])


def store_snapshot(root: str) -> pd.DataFrame:
    best = {}
    for r in load(root, "stored_words").itertuples(index=False):
        record = None if r.record is None else bytes(r.record)
        key = (r.batch_time, r.written_at, r[1], (r.record_json is not None, (r.record_json or "").encode()), (record is not None, record or b""))
        if r.word not in best or key > best[r.word][0]:
            best[r.word] = key, (r.word, r[1], r.batch_time, r.written_at,
                                 None if record is None else record.hex().upper(), r.record_json)
    return pd.DataFrame([row for _, row in best.values()],
                        columns=["word", "count", "batch_time", "written_at", "record_hex", "record_json"])


def store_backfill(root: str, day: str = "2026-03-04") -> pd.DataFrame:
    start = int(pd.Timestamp(day, tz="UTC").timestamp() * 1000)
    inside = range(start, start + 86_400_000)
    topics = load(root, "topics")
    subscribed = set(topics[topics.subscribed.fillna(False).astype(bool)].topic)
    counts = Counter()
    for r in records(root).itertuples(index=False):
        if r.topic in subscribed and batch_ms(r.log_append_time) in inside:
            counts.update((batch_ms(r.log_append_time), w) for w in words_of(r.value))
    best = {}
    for (batch, word), n in counts.items():
        best[word] = max(best.get(word, (0,)), (batch, 0, n, True))
    for r in load(root, "stored_words").itertuples(index=False):
        if r.batch_time not in inside:
            best[r.word] = max(best.get(r.word, (0,)), (r.batch_time, us(r.written_at), r[1], False))
    return pd.DataFrame([(w, e[2], e[0], e[3]) for w, e in best.items()],
                        columns=["word", "count", "batch_time", "rerun"])


def store_write_repair(root: str) -> pd.DataFrame:
    log = load(root, "commit_log")
    commits = set(zip(log.topic, log.batch_time))
    ranges = defaultdict(set)
    for batch, _, (topic, partition, start, end) in _row_elements(root):
        if (topic, batch) in commits:
            ranges[topic, partition].add((batch, start, end))
    counts = Counter()
    for r in records(root).itertuples(index=False):
        for batch in {b for b, start, end in ranges[r.topic, r.partition] if start <= r.offset < end}:
            counts.update((batch, w) for w in words_of(r.value))
    stored = load(root, "stored_words")
    written = set(zip(stored.batch_time, stored.word))
    return pd.DataFrame([(b, w, n) for (b, w), n in counts.items() if (b, w) not in written],
                        columns=["batch_time", "word", "count"])


def account_erasure(root: str) -> pd.DataFrame:
    def entries(recs):
        found = {}
        for batch, words in batch_counts(recs).items():
            for word, n in words.items():
                found[word] = max(found.get(word, (0, 0)), (batch, n))
        return found

    everything = records(root)
    before = entries(everything)
    after = entries(everything[[k is None or not bytes(k).endswith(b"0") for k in everything.key]])
    rows = [(w, n, b, *reversed(after.get(w, (None, None)))) for w, (b, n) in before.items() if after.get(w) != (b, n)]
    return pd.DataFrame(rows, columns=["word", "old_count", "old_batch_time", "count", "batch_time"], dtype=object)


def topic_archive(root: str) -> pd.DataFrame:
    days = defaultdict(list)
    for r in records(root).itertuples(index=False):
        day = pd.Timestamp(r.log_append_time).date()
        days[r.topic, day, r.partition].append((r.offset, b"" if r.value is None else bytes(r.value)))
    return pd.DataFrame(
        [(*key, len(v), min(o for o, _ in v), max(o for o, _ in v), sum(len(b) for _, b in v),
          sum(zlib.crc32(b) for _, b in v)) for key, v in days.items()],
        columns=["topic", "day", "partition", "records", "first_offset", "last_offset", "value_bytes", "value_crc"])


def message_text_word_count(root: str) -> pd.DataFrame:
    topics = load(root, "topics")
    as_json = set(topics[topics.payload_format == "json"].topic)
    counts = Counter()
    for r in records(root).itertuples(index=False):
        if r.topic not in as_json or r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode("utf-8").removeprefix("\ufeff"))
        except ValueError:
            continue
        if isinstance(doc, dict):
            for name in ("text", "title", "subject", "body"):
                if isinstance(doc.get(name), str):
                    counts.update((r.topic, w) for w in WORD.findall(doc[name]))
    return pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["topic", "word", "count"])


def ledger_roundtrip(root: str) -> pd.DataFrame:
    topics = load(root, "topics")
    subscribed = set(topics[topics.subscribed.fillna(False).astype(bool)].topic)
    offsets = defaultdict(list)
    for r in records(root).itertuples(index=False):
        if r.topic in subscribed:
            offsets[batch_ms(r.log_append_time), r.topic, r.partition].append(r.offset)
    return pd.DataFrame([(*k, min(v), max(v) + 1) for k, v in offsets.items()],
                        columns=["batch_time", "topic", "partition", "from_offset", "until_offset"])


def stream_restart_own_ledger(root: str, stop_time: int = 1_772_668_800_000) -> pd.DataFrame:
    """Two runs over the records; the second starts where the first one's committed ranges end."""
    topics = load(root, "topics")
    r = records(root)
    r = r[r.topic.isin(topics.topic[topics.subscribed.fillna(False).astype(bool)])]
    found, ends = Counter(), {}
    rows = [(t, p, o, batch_ms(at), v) for t, p, o, at, v in zip(r.topic, r.partition, r.offset, r.log_append_time, r.value)]
    for topic, partition, offset, batch, _ in rows:
        if batch < stop_time:
            ends[topic, partition] = max(ends.get((topic, partition), 0), offset + 1)
    for topic, partition, offset, batch, value in rows:
        run = 1 if batch < stop_time else 2
        if run == 1 or offset >= ends.get((topic, partition), 0):
            found.update((batch, w, run) for w in words_of(value))
    return pd.DataFrame([(b, w, n, run) for (b, w, run), n in found.items()], columns=["batch_time", "word", "count", "run"])


RANGES = [("2026-03-03 07:13", "2026-03-05 18:41"), ("2026-03-05 18:41", "2026-03-06 00:02"), ("2026-03-03 07:13", "2026-03-06 00:02")]


def range_word_counts(root: str) -> pd.DataFrame:
    r = records(root)
    rows = []
    for start, end in [(pd.Timestamp(a), pd.Timestamp(b)) for a, b in RANGES]:
        inside = [us(start) <= us(t) < us(end) for t in r.log_append_time]
        rows += [(start, end, w, n) for w, n in Counter(w for v in r.value[inside] for w in words_of(v)).items()]
    return pd.DataFrame(rows, columns=["range_start", "range_end", "word", "count"])


def keyword_watchlist(root: str) -> pd.DataFrame:
    """Every place of every line is compared with the keywords that start like it."""
    starts = defaultdict(list)
    for keyword in {w.lower() for w in load(root, "stored_words").word if len(w.lower()) >= 5}:
        starts[keyword[:5]].append(keyword)
    r = records(root)
    found = defaultdict(list)
    for topic, at, value in zip(r.topic, r.log_append_time, r.value):
        line = (decode(value) or "").lower()
        for keyword in {k for i in range(len(line)) for k in starts.get(line[i:i + 5], ()) if line.startswith(k, i)}:
            found[topic, keyword].append(at)
    return pd.DataFrame([(t, k, len(x), min(x), max(x)) for (t, k), x in found.items()],
                        columns=["topic", "keyword", "records", "first_append", "last_append"])


def key_sessions(root: str) -> pd.DataFrame:
    r = records(root)
    times = defaultdict(list)
    for key, at in zip(r.key, r.timestamp):
        if key is not None:
            times[decode(key)].append(at)
    rows = []
    for key, found in times.items():
        session = []
        for at in sorted(found):
            if session and us(at) - us(session[-1]) > 30 * MINUTE_US:
                rows.append((key, session[0], session[-1], len(session)))
                session = []
            session.append(at)
        rows.append((key, session[0], session[-1], len(session)))
    return pd.DataFrame(rows, columns=["key", "session_start", "session_end", "records"])


def store_lookup(root: str) -> pd.DataFrame:
    s = load(root, "stored_words")
    best = {}
    for row in zip(s.word, s.batch_time, s.written_at, s["count"]):
        best[row[0]] = max(best.get(row[0], row[1:]), row[1:])
    rows = [(w, w in best, *((best[w][2], best[w][0], best[w][1]) if w in best else (None,) * 3))
            for w in ("a", "The", "to", "TO", "afa", "faf")]
    return pd.DataFrame(rows, columns=["word", "found", "count", "batch_time", "written_at"])


def line_templates(root: str) -> pd.DataFrame:
    r = records(root)
    lines = defaultdict(list)
    for topic, value in zip(r.topic, r.value):
        if value is not None:
            lines[topic].append(re.findall("[^ \t\r\n]+", decode(value)))
    rows = Counter()
    for topic, found in lines.items():
        seen = Counter(x for tokens in found for x in enumerate(tokens))
        for tokens in found:
            shown = []
            in_field = False
            for x in enumerate(tokens):
                constant = seen[x] * 10 >= len(found)
                if constant or not in_field:
                    shown.append(x[1] if constant else "*")
                in_field = not constant
            rows[topic, " ".join(shown)] += 1
    return pd.DataFrame([(*k, n) for k, n in rows.items()], columns=["topic", "template", "lines"])


def message_schema(root: str) -> pd.DataFrame:
    def refuse(name):
        raise ValueError(name)

    topics = load(root, "topics")
    wanted = set(topics.topic[topics.payload_format == "json"])
    names = {str: "string", bool: "boolean", list: "array", dict: "object", type(None): "null", int: "integer", float: "decimal"}
    r = records(root)
    found = defaultdict(list)
    for topic, value, at in zip(r.topic, r.value, r.log_append_time):
        if topic in wanted and value is not None:
            try:
                doc = json.loads(bytes(value).removeprefix(b"\xef\xbb\xbf").decode("utf-8"), parse_constant=refuse)
            except ValueError:
                continue
            for field, x in doc.items() if isinstance(doc, dict) else ():
                found[topic, field, names[type(x)]].append(at)
    return pd.DataFrame([(*k, len(x), min(x), max(x)) for k, x in found.items()],
                        columns=["topic", "field", "type", "messages", "first_append", "last_append"])


def latest_messages(root: str) -> pd.DataFrame:
    r = records(root)
    best = {}
    for topic, key, value, partition, offset, at in zip(r.topic, r.key, r.value, r.partition, r.offset, r.log_append_time):
        if key is not None:
            name = (topic, bytes(key).hex().upper())
            if name not in best or (at, partition, offset) > best[name][0]:
                best[name] = ((at, partition, offset), value)
    return pd.DataFrame([(*name, bytes(value).hex().upper(), partition, offset, at)
                         for name, ((at, partition, offset), value) in best.items() if value is not None],
                        columns=["topic", "key_hex", "value_hex", "partition", "offset", "log_append_time"])
