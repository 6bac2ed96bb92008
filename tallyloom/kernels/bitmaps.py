"""Match itemsets against a batch of baskets using bitmaps packed 64 baskets per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BITMAP_WORDS = 2_000_000


class ItemsetFinder:
    """Finds the baskets that contain each of a fixed list of non-empty itemsets."""

    def __init__(self, itemsets: pa.ListArray):
        self.itemsets = itemsets
        encoded = itemsets.flatten().dictionary_encode()
        self._items = encoded.dictionary
        sizes = itemsets.value_lengths().to_numpy()[:, None]
        # Pad shorter itemsets with their last item so that all have the same number of columns.
        columns = np.minimum(np.arange(sizes.max(initial=1)), sizes - 1)
        self._members = encoded.indices.to_numpy()[
            sizes.cumsum(axis=0) - sizes + columns
        ].T

    def bitmaps(self, baskets: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset and one bitmap per itemset for each chunk of baskets."""
        chunk_size = 64 * max(
            1, MAX_BITMAP_WORDS // (len(self.itemsets) + len(self._items) + 1)
        )
        for offset in range(0, len(baskets), chunk_size):
            chunk = baskets.slice(offset, chunk_size)
            items = (
                pc.index_in(chunk.flatten(), self._items)
                .fill_null(len(self._items))
                .to_numpy()
            )
            rows = np.repeat(
                np.arange(len(chunk)), chunk.value_lengths().fill_null(0).to_numpy()
            )
            item_bitmaps = np.zeros(
                (len(self._items) + 1, (len(chunk) + 63) // 64), np.uint64
            )
            np.bitwise_or.at(
                item_bitmaps, (items, rows // 64), 1 << (rows % 64).astype(np.uint64)
            )
            matches = item_bitmaps[self._members[0]]
            for item_indices in self._members[1:]:
                matches &= item_bitmaps[item_indices]
            yield offset, matches

    def counts(self, baskets: pa.ListArray) -> np.ndarray:
        """Count the baskets that contain each itemset."""
        counts = np.zeros(len(self.itemsets), np.int64)
        for _, matches in self.bitmaps(baskets):
            counts += np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
        return counts


class RuleMatcher:
    """Applies association rules to baskets. The rules must be sorted best first."""

    def __init__(
        self, antecedents: pa.ListArray, consequents: pa.Array, confidences: pa.Array
    ):
        singletons = type(antecedents).from_arrays(
            np.arange(len(consequents) + 1), consequents, antecedents.type
        )
        self._finder = ItemsetFinder(pa.concat_arrays([antecedents, singletons]))
        self._offers = pc.make_struct(
            consequents, confidences, field_names=["item", "confidence"]
        )
        codes = consequents.dictionary_encode().indices.to_numpy()
        self._rivals = np.split(
            np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
        )

    def suggestions(self, baskets: pa.ListArray, limit: int | None) -> pa.ListArray:
        """Return each basket's missing consequents with their highest confidence, best first."""
        rows = [np.zeros(0, np.int64)]
        rules = [np.zeros(0, np.int64)]
        for row_offset, matches in self._finder.bitmaps(baskets):
            fired = matches[: len(self._offers)] & ~matches[len(self._offers) :]
            for rule_group in self._rivals:
                fired[rule_group] = _keep_first_set_bits(fired[rule_group], 1)
            if limit is not None:
                fired = _keep_first_set_bits(fired, limit)
            rule, word = np.nonzero(fired)
            (bits,) = np.unpackbits(
                fired[rule, word].view(np.uint8), bitorder="little"
            ).nonzero()
            rows.append(row_offset + 64 * word[bits // 64] + bits % 64)
            rules.append(rule[bits // 64])
        row = np.concatenate(rows)
        rule = np.concatenate(rules)
        offsets = np.bincount(row + 1, minlength=len(baskets) + 1).cumsum()
        rules_by_basket = rule[np.argsort(row, kind="stable")]
        return pa.ListArray.from_arrays(offsets, self._offers.take(rules_by_basket))


def _keep_first_set_bits(bitmaps: np.ndarray, count: int) -> np.ndarray:
    """Keep each basket's bit only in the first ``count`` bitmaps where it is set."""
    excess_bits = bitmaps.copy()
    for _ in range(count):
        excess_bits[1:] &= np.bitwise_or.accumulate(excess_bits[:-1])
        excess_bits[:1] = 0
    return bitmaps & ~excess_bits
