"""Picking the best products to add to open baskets, many baskets at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rules that are looked at together, about.
RULES_AT_ONCE = 1 << 22

SUGGESTED = "invoice string, rank int, stock_code string, confidence double, lift double"


def suggest(rules: pa.Table, n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``n`` best new products for each (invoice, basket); ``rules`` come best first."""
    names = pc.unique(rules.column("antecedent"))
    number = lambda values: pc.index_in(values, names).to_numpy(zero_copy_only=False)
    first, leads_to = number(rules.column("antecedent")), number(rules.column("consequent")).astype(np.int64)
    by_product = np.argsort(first, kind="stable")
    begin = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=len(names)))])

    def pick(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("basket")
        item = pc.fill_null(pc.index_in(lists.flatten(), names), -1).to_numpy()
        basket = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())[item >= 0]
        item = item[item >= 0]
        held = np.zeros((len(batch), len(names)), bool)
        held[basket, item] = True
        # At most as many rules as the basket has products lead to one of them.
        tried = np.minimum(begin[item + 1] - begin[item], held.sum(axis=1)[basket] + n)
        start = np.cumsum(tried) - tried
        at = np.repeat(np.arange(len(item)), tried)
        rule = by_product[begin[item[at]] + np.arange(len(at)) - start[at]]
        new = ~held[basket[at], leads_to[rule]]
        earlier = np.cumsum(new) - new
        best = new & (earlier - earlier[start[at]] < n)
        owner, rule = np.divmod(np.sort(basket[at[best]] * len(rules) + rule[best]), len(rules))
        once = np.sort(np.unique(owner * len(names) + leads_to[rule], return_index=True)[1])
        owner, rule = owner[once], rule[once]
        rank = np.arange(1, len(owner) + 1) - np.searchsorted(owner, owner)
        owner, rule, rank = owner[rank <= n], rule[rank <= n], rank[rank <= n]
        told = rules.take(pa.array(rule)).combine_chunks()
        columns = [batch.column("invoice").take(pa.array(owner)), pa.array(rank, pa.int32())]
        columns += [pa.concat_arrays(told.column(c).chunks or [pa.array([], told.schema.field(c).type)]) for c in ("consequent", "confidence", "lift")]
        return pa.RecordBatch.from_arrays(columns, ["invoice", "rank", "stock_code", "confidence", "lift"])

    for batch in batches if len(rules) else ():
        sizes = pc.list_value_length(batch.column("basket")).to_numpy().astype(np.int64)
        work = np.cumsum(sizes * (sizes + n) + len(names))
        cuts = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, RULES_AT_ONCE))
        for a, b in pairwise(sorted({*cuts.tolist(), len(batch)})):
            yield pick(batch.slice(a, b - a))
