"""Quality rules as a short-circuit cascade: a text is rejected by the first rule it breaks.

The verdict doesn't depend on the rules' order, but the time does. So each rule is first run on a
sample of texts, to see how long it takes and how many texts it rejects. The rules are then ordered by
rejections per second: cheap rules that reject much come first, and costly ones see few texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewline.llm.text_measures import TextMeasures
from crewline.llm.texts import bounded_sample, keep_texts, measure_texts, slices


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


#: What almost every usable text fulfils.
BASE_RULES = (
    Rule("fewer than 50 words", lambda t: t.n_words < 50),
    Rule("over half of the words in repeated three-word windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("over one markup symbol in ten words", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("over three exclamation marks in ten words", lambda t: 10 * t.n_shouts > 3 * t.n_words),
    Rule("over three words of ten in capitals", lambda t: 10 * t.n_upper > 3 * t.n_words),
    Rule("over one word in five equals the word before", lambda t: 5 * t.n_same_neighbours > t.n_words),
    Rule("over half of the lines repeat an earlier one", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("words of over 20 characters on average", lambda t: t.word_chars > 20 * t.n_words),
)
COSTS = pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())])


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejections per second on a random sample of up to ``sample_rows`` texts.

    Each rule is timed on fresh measures, as if it came first. Without texts the order stays.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                texts, found = part.column(0).to_pylist(), []
                for i, rule in enumerate(rules):
                    start = time.thread_time()
                    rejected = sum(rule.rejects(TextMeasures(t)) for t in texts)
                    found.append({"rule": i, "seconds": time.thread_time() - start, "rejected": rejected})
                yield pa.RecordBatch.from_pylist(found, COSTS)

    sample = bounded_sample(documents.select(text), sample_rows)
    costs = (sample.mapInArrow(run, from_arrow_schema(COSTS)).groupBy("rule")
             .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in costs}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def accepted(text: TextMeasures, rules: Sequence[Rule]) -> bool:
    return not any(rule.rejects(text) for rule in rules)


def judge_texts(documents: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = (),
                carry: Sequence[str | Column] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``carry`` columns with the named ``measures`` of each text, ``base_failed`` and ``kept``.

    Null and empty texts have no words and break the first base rule. Every row gives one row.
    """
    fields = pa.schema([*((m, pa.int64()) for m in measures), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def measure(texts: list[str | None]) -> Sequence[Sequence]:
        found = [TextMeasures(t) for t in texts]
        kept = [accepted(t, rules) for t in found]
        failed = [not k and not accepted(t, BASE_RULES) for t, k in zip(found, kept, strict=True)]
        return [*([getattr(t, m) for t in found] for m in measures), failed, [k and not f for k, f in zip(kept, failed)]]

    return measure_texts(documents, text, carry, fields, measure)


def keep_good_texts(documents: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text breaks no rule, with all their columns."""
    return keep_texts(documents, text, lambda texts: [accepted(TextMeasures(t), rules) for t in texts])
