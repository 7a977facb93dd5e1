"""The unigram base is exact, and the mixing model is a proper, learning distribution."""

import math
import re
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.functions.arrays import RaggedArray
from tillwise.llm import context_counts, lm_scoring
from tillwise.llm.batches import broadcast_model
from tillwise.llm.context_mixing import (
    ORDERS,
    ContextHasher,
    EventCounts,
    ForecastCache,
)
from tillwise.llm.lm_scoring import CorpusModel, ModelLimits, spell

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 30) for seed in range(150)),
    generate_text(0, 30),
]

# So few words are broadcast that most are joined.
LIMITS = ModelLimits(frequent_words=200, row_bits=15, mixer_sample_bytes=60_000)

# Made up for the tests: words of every length around that of the history, and stray bytes.
VARIABLE_LENGTH_TEXTS = [
    b"",
    b" ".join(
        b"katomineru"[length % 7 :].ljust(length, b"a")[:length] for length in range(40)
    ),
    b"  two  spaces and no end",
    bytes(range(256)) * 2,
    b"a" * 400,
    b" ",
]


@pytest.fixture(scope="module")
def model(spark):
    return CorpusModel(make_texts_df(spark, enumerate(TRAINING_TEXTS)), LIMITS)


@pytest.fixture(scope="module")
def joined_model(spark):
    """A model whose contexts outgrow the broadcast."""
    return CorpusModel(
        make_texts_df(spark, enumerate(TRAINING_TEXTS)), replace(LIMITS, row_bits=4)
    )


@pytest.fixture
def wave_plan(spark, joined_model, monkeypatch, capsys):
    """The executed plan of a wave in which texts meet their rare contexts."""
    store = lm_scoring.store

    def explaining_store(rows):
        if "bits" in rows.columns:
            rows.collect()
            rows.explain()
        return store(rows)

    monkeypatch.setattr(lm_scoring, "store", explaining_store)
    joined_model.score(store(make_texts_df(spark, enumerate(TRAINING_TEXTS[:30]))))
    return re.sub(r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0])


def bits(model, texts):
    return model.mixer.bits(RaggedArray.of_bytes(pa.array(texts, pa.binary())))


def bits_per_byte(spark, model, texts):
    scored = model.score(make_texts_df(spark, enumerate(texts)))
    return [
        value
        for _, value in collect_sorted_rows(scored.select("doc_id", "bits_per_byte"))
    ]


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_the_base_follows_its_definition(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 30),
        generate_text(1, 9, "bb"),
        generate_text(501, 6000),
    ]
    rows = [
        (None, "no id"),
        (0, texts[0]),
        *enumerate(texts),
        (50, texts[10]),
        (50, texts[10]),
    ]

    def expected(number, text):
        seen = [counts[token] for token in [*split_words(text), None]]
        base = math.fsum(math.log10((count + 1) / total) for count in seen)
        return number, len(seen), sum(count > 0 for count in seen), base

    scored = collect_sorted_rows(model.score(make_texts_df(spark, rows)))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows([row[:4] for row in scored], [expected(*row) for row in rows])
    for (_, text), (*_, score, rate) in zip(rows, scored):
        size = len(b" ".join([*split_words(text), b"\n"]))
        assert -math.inf < score < 0 and score == pytest.approx(
            -rate * size * math.log10(2)
        )


@pytest.mark.parametrize(
    "opening, length", [(b"", 2), (generate_text(7, 9).lower().encode() * 2, 1)]
)
def test_the_probabilities_of_all_continuations_add_up_to_one(model, opening, length):
    texts = [opening + bytes(ending) for ending in product(range(256), repeat=length)]
    total = np.exp2(bits(model, [opening]) - bits(model, texts)).sum()
    assert 0.97 < total < 1.001


def test_held_out_text_costs_less_than_altered_or_foreign_text(spark, model):
    text = generate_text(600, 40)
    own, backwards, foreign = bits_per_byte(
        spark, model, [text, text[::-1], generate_text(600, 40, "bb")]
    )
    assert own < 2.1 and own + 1 < min(backwards, foreign)


def test_held_out_text_costs_little_more_than_the_entropy_of_its_source(spark, model):
    # A sentence draws one of 11 lengths, and a word one of 4 lengths and that many of 10 syllables.
    texts = [generate_text(seed, 30) for seed in range(700, 740)]
    words = sum(len(text.split()) for text in texts)
    entropy = 40 * 30 * math.log10(11) + words * (math.log10(4) + 2.5)
    cost = -sum(
        row.score
        for row in model.score(make_texts_df(spark, enumerate(texts))).collect()
    )
    assert entropy < cost < 1.07 * entropy


def test_the_model_learns_while_it_reads(model):
    first, second = (generate_text(seed, 30, "dd").encode() for seed in (1, 2))
    alone, fresh, both = bits(model, [first, second, first + second])
    assert both - alone < 0.95 * fresh
    text = generate_text(800, 30).lower().encode()
    once, twice = bits(model, [text, text + b" " + text])
    assert twice - once < 0.8 * once


def test_learning_carries_through_a_long_text(model):
    text = generate_text(1, 200, "dd").encode()
    costs = np.diff(bits(model, [text[:end] for end in range(0, 9000, 60)]))
    assert costs[30:].max() < 0.8 * costs[0]
    # The openings are in another script, so only what they taught the mixer can reach the end.
    openings = (text[:900], text[:900][::-1])
    rest = generate_text(2, 200).lower().encode()
    one, other = (
        np.diff(bits(model, [each + rest[:6000], each + rest])) for each in openings
    )
    assert one != pytest.approx(other)


def test_a_text_costs_the_same_wherever_its_stretches_end(spark, model, monkeypatch):
    text = " ".join(
        [generate_text(1, 20, "dd"), generate_text(2, 5200), generate_text(1, 20, "dd")]
    )
    spelled = spell(pa.array(["short", text, "", generate_text(3, 40, "bb")]))
    assert spelled.lengths[1] > 1 << 18
    (rate,), costs = bits_per_byte(spark, model, [text]), []
    for size in (1 << 20, 1001):
        monkeypatch.setattr("tillwise.llm.context_mixing._STRETCH_BYTES", size)
        costs.append(model.mixer.bits(spelled))
    assert costs[1] == pytest.approx(costs[0])
    assert rate * spelled.lengths[1] == pytest.approx(costs[0][1])


def test_a_score_depends_on_no_other_text_and_no_partitioning(spark, model):
    again = CorpusModel(
        make_texts_df(spark, enumerate(TRAINING_TEXTS[::-1]), 7), LIMITS
    )
    texts = [generate_text(seed, seed).encode() for seed in range(1, 30)] * 2
    assert bits(again, texts) == pytest.approx(
        [bits(model, [text])[0] for text in texts]
    )


def test_a_last_block_takes_nothing_from_the_next_text(model):
    texts = [
        generate_text(length, 9).lower().encode()[:length] for length in range(300)
    ]
    assert bits(model, texts) == pytest.approx(
        [bits(model, [text])[0] for text in texts]
    )


def test_every_symbol_is_counted_once_in_every_context():
    texts = spell(pa.array(TRAINING_TEXTS))
    hasher = ContextHasher.fit(np.bincount(texts.values, minlength=256), row_bits=10)
    symbols, _, events = hasher.contexts(texts)
    for counts, seen in zip(hasher.count(texts), events, strict=True):
        followers = np.bincount((counts.events % 16).astype(int), counts.times, 16)
        assert np.array_equal(followers, np.bincount(symbols.values, None, 16))
        assert dict(zip(counts.events.tolist(), counts.times.tolist())) == Counter(
            seen.tolist()
        )
        assert not EventCounts.total(
            [counts, EventCounts(counts.events, -counts.times)]
        ).times.any()


def test_scores_are_the_same_when_the_contexts_outgrow_the_broadcast(spark, model):
    joined = CorpusModel(
        make_texts_df(spark, enumerate(TRAINING_TEXTS)), replace(LIMITS, row_bits=4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[20],
        generate_text(500, 30),
        generate_text(1, 9, "dd"),
        generate_text(501, 6000),
    ]
    assert bits_per_byte(spark, joined, texts) == pytest.approx(
        bits_per_byte(spark, model, texts)
    )
    assert joined.mixer.counts is None


def test_texts_meet_their_rare_contexts_a_part_at_a_time(spark, model, monkeypatch):
    joined = CorpusModel(
        make_texts_df(spark, enumerate(TRAINING_TEXTS)), replace(LIMITS, row_bits=4)
    )
    rows = [
        *enumerate(TRAINING_TEXTS[:90]),
        *[(None, None), (7, generate_text(7, 9))] * 3,
    ]
    expected = collect_sorted_rows(model.score(make_texts_df(spark, rows)))
    store = lm_scoring.store
    sizes = []

    def counting_store(part):
        stored = store(part)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(lm_scoring, "store", counting_store)
    monkeypatch.setattr(lm_scoring, "_BUNDLE_BYTES", 10_000, raising=False)
    assert_same_rows(
        collect_sorted_rows(joined.score(make_texts_df(spark, rows))), expected
    )
    assert len(expected) == len(rows) and max(sizes) < len(rows) / 2
    assert joined.score(make_texts_df(spark, [])).count() == 0


def test_texts_are_shuffled_only_to_their_bundle(wave_plan):
    keys = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", wave_plan)
    assert sorted(keys) == ["bundle", "bundle", "context, shard"]
    assert "HashAggregate" not in wave_plan


def test_requests_are_shuffled_without_the_counts(wave_plan):
    together, apart = wave_plan.split("- Union")
    by_shard = "Exchange hashpartitioning(context, shard"
    assert (together.count(by_shard), apart.count(by_shard)) == (0, 1)


@pytest.mark.parametrize("setting", ["unionOutputPartitioning", "adaptive.enabled"])
def test_requests_find_their_counts_however_spark_plans(
    spark, model, joined_model, setting
):
    rows = make_texts_df(
        spark,
        [
            *enumerate(TRAINING_TEXTS[:30]),
            *[(None, None), (7, generate_text(7, 9))] * 2,
        ],
    )
    expected = collect_sorted_rows(model.score(rows))
    spark.conf.set(f"spark.sql.{setting}", False)
    try:
        assert_same_rows(collect_sorted_rows(joined_model.score(rows)), expected)
    finally:
        spark.conf.unset(f"spark.sql.{setting}")


def test_hot_rows_are_merged_before_their_bundle_and_all_others_in_it(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_BUNDLE_BYTES", 10_000)
    hot = [(None, None), (7, generate_text(7, 9))]
    others = [
        *enumerate(TRAINING_TEXTS[:40]),
        *[(None, ""), (8, None), (8, "a"), (8, "b")] * 3,
    ]
    rows = [*hot * 500, *others]
    dealt, count = lm_scoring._assign_bundles(
        make_texts_df(spark, rows, 5).select("doc_id", "text")
    )
    assert (
        count == sum(len((text or "").encode()) + 16 for _, text in rows) // 10_000 + 1
    )
    assert dealt.count() == len(hot) + len(others)
    gathered = lm_scoring._repartition_and_merge_duplicates(dealt).collect()
    assert len(gathered) == len(set(rows))
    assert {(row.doc_id, row.text): row.copies for row in gathered} == Counter(rows)


def test_every_copy_of_a_hot_row_is_scored(spark, model, joined_model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BUNDLE_BYTES", 10_000)
    rows = make_texts_df(
        spark,
        [*[(None, None), (7, generate_text(7, 1))] * 200, *[(8, ""), (8, "a")] * 2],
    )
    assert_same_rows(
        collect_sorted_rows(joined_model.score(rows)),
        collect_sorted_rows(model.score(rows)),
    )


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_long_texts_take_part_in_fitting_the_weights(spark):
    text = generate_text(900, 1500)
    assert len(text) > LIMITS.mixer_sample_bytes
    weights = CorpusModel(make_texts_df(spark, [(1, text)]), LIMITS).mixer.weights
    assert np.ptp(weights) > 0.1


def test_the_weights_are_fitted_on_all_text_however_little_a_task_holds(spark, model):
    limits = replace(LIMITS, mixer_sample_bytes=100)
    weights = CorpusModel(
        make_texts_df(spark, enumerate(TRAINING_TEXTS)), limits
    ).mixer.weights
    texts = spell(pa.array([generate_text(seed, 2) for seed in range(700, 740)]))
    costs = replace(model.mixer, weights=weights).bits(texts)
    assert costs.sum() == pytest.approx(model.mixer.bits(texts).sum(), rel=0.005)


def test_every_symbol_of_every_copy_takes_part_in_the_fit(model, monkeypatch):
    monkeypatch.setattr("tillwise.llm.context_mixing._STRETCH_BYTES", 1001)
    texts = spell(
        pa.array(
            [
                generate_text(1, 3),
                generate_text(2, 90),
                None,
                generate_text(3, 4),
                generate_text(4, 5),
            ]
        )
    )
    copies = np.array([1, 2, 3, 4, 5])
    _, uses = model.mixer.fit_weights(texts, copies, held_bytes=100)
    assert uses.sum() == model.mixer.hasher.contexts(texts)[0].lengths @ copies


def test_a_left_out_occurrence_is_forecast_as_if_it_had_not_been_counted():
    events = np.array([0x10] * 23 + [0x13, 0x25, 0x31, 0x31], np.uint64)
    without = [
        EventCounts.of(np.delete(events, at)).forecasts(events[[at]])[0]
        for at in range(27)
    ]
    assert EventCounts.of(events).forecasts(events, left_out=1).tolist() == without


def test_cache_look_ups_are_shared_among_orders_and_among_repeats(model, monkeypatch):
    find, sizes = ForecastCache.find, []

    def counting_find(cache, events):
        sizes.append(len(events))
        return find(cache, events)

    def look_ups(action, copies):
        sizes.clear()
        action(spell(pa.array([generate_text(3, 30)] * copies)))
        return sum(sizes)

    monkeypatch.setattr(ForecastCache, "find", counting_find)
    symbols = model.mixer.hasher.contexts(spell(pa.array([generate_text(3, 30)])))[0]
    assert look_ups(model.mixer.bits, 1) < 1.5 * len(symbols.values)
    assert look_ups(model.mixer.uncached, 20) == look_ups(model.mixer.uncached, 1)


@pytest.mark.parametrize("common", [b" katomineru", b"katomineru"])
def test_events_follow_their_definition(common):
    hasher = ContextHasher.fit(np.bincount(list(common), minlength=256), row_bits=4)

    def digits(data):
        cells = hasher.spellings[list(data)].view(np.uint8)
        return "".join(f"{cell % 16:x}" for cell in cells if cell != 0xFF)

    expected = []
    for text in VARIABLE_LENGTH_TEXTS:
        history, word = "", digits(b" " * 16)
        for byte in text:
            for symbol in digits([byte]):
                history, word = history + symbol, word + symbol
                contexts = [*(history[-order - 1 :] for order in ORDERS), word[-16:]]
                expected.append([int(context, 16) for context in contexts])
            word = digits(b" " * 16) if byte == ord(" ") else word
    events = hasher.contexts(RaggedArray.of_bytes(pa.array(VARIABLE_LENGTH_TEXTS)))[2]
    assert np.stack(events, axis=1).tolist() == expected


def test_derived_counts_are_those_of_the_texts(model):
    events = model.mixer.hasher.contexts(spell(pa.array(TRAINING_TEXTS)))[2]
    for counts, seen in zip(model.mixer.counts, events, strict=True):
        assert dict(zip(counts.events.tolist(), counts.times.tolist())) == Counter(
            seen.tolist()
        )


@pytest.mark.parametrize("stretch", [7, 101, 1 << 18])
def test_exactly_the_events_that_reading_lacks_are_requested(
    model, monkeypatch, stretch
):
    monkeypatch.setattr("tillwise.llm.context_mixing._STRETCH_BYTES", stretch)
    texts = RaggedArray.of_bytes(
        pa.array(
            [
                *VARIABLE_LENGTH_TEXTS,
                generate_text(1, 5, "dd").encode(),
                generate_text(600, 9).encode(),
            ]
        )
    )
    tables = [counts.tabulated() for counts in model.mixer.counts]
    lacked = [set() for _ in tables]

    def fetched(context, events):
        lacked[context].update(events.tolist())
        return tables[context](events)

    assert model.mixer.bits(texts, fetched).tolist() == model.mixer.bits(texts).tolist()
    assert [events.tolist() for events in model.mixer.uncached(texts)] == list(
        map(sorted, lacked)
    )


def test_a_shared_model_is_not_held_twice_while_it_arrives(spark):
    noise = np.random.default_rng(0).integers(2**32, size=(20_000, 4), dtype=np.uint32)
    tables = [np.arange(1 << 21) % 7, noise, np.zeros(0, np.uint64)]
    shared = broadcast_model(spark, tables)
    arrived, peak = measure_peak_memory(lambda: shared.value)
    for table, copy in zip(tables, arrived, strict=True):
        np.testing.assert_array_equal(copy, table, strict=True)
    assert peak < 1.2 * sum(table.nbytes for table in tables)


def test_a_counting_task_holds_its_events_once(model, monkeypatch):
    monkeypatch.setattr(context_counts, "_HELD_BYTES", 1 << 23)
    hasher = model.mixer.hasher
    piece = pa.record_batch({"text": [generate_text(1, 30)] * 50})
    parts = context_counts._count_order_events(spell, hasher, 3, [piece] * 60)
    parts, peak = measure_peak_memory(lambda: list(parts))
    rows = [row for part in parts for row in pa.table(part).to_pylist()]
    for order, once in enumerate(hasher.count(spell(piece["text"]))[:-1]):
        own = [
            context_counts._deserialize_counts(row)
            for row in rows
            if row["context"] == order
        ]
        assert np.array_equal(EventCounts.total(own).events, once.events)
        assert np.array_equal(EventCounts.total(own).times, 60 * once.times)
    assert len(parts) > len(ORDERS) and peak < 1.6 * (1 << 23)


def test_a_fitting_task_holds_one_part_of_its_texts_at_a_time(model, monkeypatch):
    monkeypatch.setattr("tillwise.llm.context_mixing._FITTING_PASSES", 1)
    part = [generate_text(1, 30)] * 400
    held_bytes = len(spell(pa.array(part)).values)

    def peak(parts):
        texts = spell(pa.array(part * parts))
        copies = np.ones(len(part) * parts)
        return measure_peak_memory(
            lambda: model.mixer.fit_weights(texts, copies, held_bytes)
        )[1]

    assert peak(3) < 1.2 * peak(1)


def test_spelling_folds_only_capitals_and_white_space():
    texts = [
        *VARIABLE_LENGTH_TEXTS,
        None,
        *(bytes([byte]) for byte in range(256)),
        b"A\tb " * 100_000,
        b" End",
    ]
    expected = [b" ".join([*(text or b"").lower().split(), b"\n"]) for text in texts]
    assert [text.tobytes() for text in spell(pa.array(texts))] == expected


def test_more_rows_than_an_event_can_name_are_refused():
    with pytest.raises(ValueError, match="row_bits"):
        ContextHasher.fit(np.zeros(256), row_bits=25)


def test_empty_tables(spark, model):
    assert model.score(make_texts_df(spark, [])).count() == 0
    row = (
        CorpusModel(make_texts_df(spark, []))
        .score(make_texts_df(spark, [(1, "a b")]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
