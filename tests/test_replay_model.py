"""The replayed change log against a direct simulation of the stream, on random small archives."""

from collections import Counter

from hypothesis import given, settings, strategies as st

from tests import inputs
from wordtide.plans import replay

DELAY_MS = 2000


def _words(text):
    if text is None:
        return []
    if text == "":
        return [""]
    if text.rstrip(" ") == "":
        return []
    return text.rstrip(" ").split(" ")


def simulate(rows, lag=1, delay_ms=DELAY_MS, stats=None):
    """Per landing in order: drop words at or before the watermark, emit changed running counts."""
    first = {}
    for topic, part, off, _, value, ts, _, landing in rows:
        key = (topic, part, off)
        if key not in first or landing < first[key][2]:
            first[key] = (value, ts, landing)
    landings = sorted({landing for _, _, landing in first.values()})
    maxima, counts, log = [], Counter(), []
    for i, landing in enumerate(landings):
        earlier = [m for m in maxima[: max(0, i - lag + 1)] if m is not None]
        wm = max(earlier) - delay_ms if earlier else None
        gained, batch_max = Counter(), None
        for value, ts, at in first.values():
            if at != landing:
                continue
            words = _words(value.decode() if value is not None else None)
            if words:
                batch_max = ts if batch_max is None else max(batch_max, ts)
            for w in words:
                if wm is None or ts > wm:
                    gained[(w, ts)] += 1
                elif stats is not None:
                    stats["dropped"] += 1
        for key, n in gained.items():
            counts[key] += n
            log.append((landing, key[0], key[1], counts[key]))
            if stats is not None:
                stats["kept"] += n
        maxima.append(batch_max)
    return sorted(log)


# Made-up messages: a few words, empty text, spaces only and tombstones.
texts = st.sampled_from([b"a", b"a b", b"b  c", b"", b"   ", None, b"c c", b" a"])
rows = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 12), texts, st.integers(0, 8000), st.integers(0, 4), st.booleans()),
    min_size=1, max_size=25,
)


def _archive(spec):
    """One record per (partition, offset), the first spec row winning; a copy lands again one landing later."""
    records, seen = [], set()
    for part, off, value, ts_ms, landing, copied in spec:
        if (part, off) in seen:
            continue
        seen.add((part, off))
        row = ("t", part, off, None, value, ts_ms, 0, landing)
        records.append(row)
        if copied:
            records.append(row[:7] + (landing + 1,))
    return records


def _as_spark(rows):
    return [(t, p, o, k, v, inputs.at(ts / 1000), tt, inputs.landing(lnd)) for t, p, o, k, v, ts, tt, lnd in rows]


def _from_spark(df):
    out = []
    for r in df.collect():
        landing = int((inputs.utc(r.landed_at) - inputs.LANDING0).total_seconds() // 600)
        ts = round((inputs.utc(r.timestamp) - inputs.BASE).total_seconds() * 1000)
        out.append((landing, r.word, ts, r.word_count))
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(rows)
def test_changelog_matches_simulation(spark, spec):
    records = _archive(spec)
    df = inputs.archive_df(spark, _as_spark(records))
    assert _from_spark(replay.changelog(df)) == simulate(records)
    assert _from_spark(replay.changelog(df, lag=2)) == simulate(records, lag=2)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_delay_sweep_matches_simulation(spark, spec):
    records = _archive(spec)
    df = inputs.archive_df(spark, _as_spark(records))
    delays = [0, 1, 2, 5]
    got = {r.delay_s: (r.kept_words, r.dropped_words, r.kept_keys, r.emissions)
           for r in replay.delay_sweep(df, delays).collect()}
    for d in delays:
        stats = Counter()
        log = simulate(records, delay_ms=d * 1000, stats=stats)
        keys = len({(w, ts) for _, w, ts, _ in log})
        assert got[d] == (stats["kept"], stats["dropped"], keys, len(log)), d


def simulate_progress(rows):
    """Per landing: records, words, dropped words, watermark (ms), latest word time (ms), emissions."""
    first = {}
    for topic, part, off, _, value, ts, _, landing in rows:
        key = (topic, part, off)
        if key not in first or landing < first[key][2]:
            first[key] = (value, ts, landing)
    out, prior = [], None
    for landing in sorted({at for _, _, at in first.values()}):
        wm = prior - DELAY_MS if prior is not None else None
        recs = [(v, ts) for v, ts, at in first.values() if at == landing]
        words = dropped = 0
        top, keys = None, set()
        for value, ts in recs:
            ws = _words(value.decode() if value is not None else None)
            words += len(ws)
            if ws:
                top = ts if top is None else max(top, ts)
            for w in ws:
                if wm is not None and ts <= wm:
                    dropped += 1
                else:
                    keys.add((w, ts))
        out.append((landing, len(recs), words, dropped, wm, top, len(keys)))
        if top is not None:
            prior = top if prior is None else max(prior, top)
    return out


@settings(max_examples=12, deadline=None)
@given(rows)
def test_batch_progress_matches_simulation(spark, spec):
    records = _archive(spec)
    df = inputs.archive_df(spark, _as_spark(records))

    def ms(t):
        return None if t is None else round((inputs.utc(t) - inputs.BASE).total_seconds() * 1000)

    got = sorted(
        (int((inputs.utc(r.landed_at) - inputs.LANDING0).total_seconds() // 600), r.records, r.words,
         r.dropped, ms(r.watermark), ms(r.max_word_time), r.emissions)
        for r in replay.batch_progress(df).collect())
    assert got == simulate_progress(records)


def simulate_state_and_late(rows):
    """Keys left in state after the last landing, and records dropped as late with their lateness."""
    first = {}
    for topic, part, off, _, value, ts, _, landing in rows:
        key = (topic, part, off)
        if key not in first or landing < first[key][2]:
            first[key] = (value, ts, landing)
    prior, kept, late = None, Counter(), []
    for landing in sorted({at for _, _, at in first.values()}):
        wm = prior - DELAY_MS if prior is not None else None
        top = None
        for key, (value, ts, at) in sorted(first.items()):
            if at != landing:
                continue
            ws = _words(value.decode() if value is not None else None)
            if ws:
                top = ts if top is None else max(top, ts)
                if wm is not None and ts <= wm:
                    late.append((key[1], key[2], len(ws), wm - ts))
                else:
                    for w in ws:
                        kept[(w, ts)] += 1
        if top is not None:
            prior = top if prior is None else max(prior, top)
    final = prior - DELAY_MS if prior is not None else None
    state = sorted((w, ts, n) for (w, ts), n in kept.items() if final is None or ts > final)
    return state, sorted(late)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_live_state_and_late_records_match_simulation(spark, spec):
    records = _archive(spec)
    df = inputs.archive_df(spark, _as_spark(records))

    def ms(t):
        return round((inputs.utc(t) - inputs.BASE).total_seconds() * 1000)

    state = sorted((r.word, ms(r.timestamp), r.word_count) for r in replay.live_state(df).collect())
    late = sorted((r.partition, r.offset, r.words_dropped, r.lateness_ms) for r in replay.late_records(df).collect())
    want_state, want_late = simulate_state_and_late(records)
    assert state == want_state
    assert late == want_late
