"""Build a suffix automaton over a shard of passages and compute matching statistics against it."""

from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm import arrays


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word-level substring of its passages and tracks the earliest document containing each.

    Each state stores the length of its ``longest`` substring, its suffix ``link``, the ``first`` passage in which
    it occurs, and its number of transitions (``degree``). Each transition stores its ``word`` and ``target`` state.
    """

    vocabulary: pa.Array
    doc_ids: pa.Array
    longest: pa.Array
    link: pa.Array
    first: pa.Array
    degree: pa.Array
    word: pa.Array
    target: pa.Array

    @classmethod
    def of(cls, passages: pa.Table) -> "SuffixAutomaton":
        """Build the automaton from ``doc_id, text`` rows in time linear in the word count (Blumer et al., 1985)."""
        passages = passages.sort_by("doc_id")
        words = arrays.Words.of(passages["text"].combine_chunks())
        separator = len(words.values.dictionary)
        longest = [0]
        link = [-1]
        first = [0]
        transitions = [{}]
        last = 0
        for passage_idx, word_ids in enumerate(
            np.split(words.values.indices.to_numpy(), words.offsets[1:-1])
        ):
            for word in [*word_ids.tolist(), separator]:
                state, last = last, len(transitions)
                longest.append(longest[state] + 1)
                link.append(0)
                first.append(passage_idx)
                transitions.append({})
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state < 0:
                    continue
                link[last] = next_state = transitions[state][word]
                if longest[next_state] > longest[state] + 1:
                    clone = len(transitions)
                    longest.append(longest[state] + 1)
                    link.append(link[next_state])
                    first.append(first[next_state])
                    transitions.append(transitions[next_state].copy())
                    link[next_state] = link[last] = clone
                    while state >= 0 and transitions[state][word] == next_state:
                        transitions[state][word] = clone
                        state = link[state]

        link[0] = 0
        degree = np.fromiter(map(len, transitions), np.int32)
        word = np.fromiter(chain.from_iterable(transitions), np.int32)
        target = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(cls._keys(degree, word))
        columns = longest, link, first, degree, word[order], target[order]
        arrow_columns = (pa.array(np.asarray(column, np.int32)) for column in columns)
        return cls(
            words.values.dictionary, passages["doc_id"].combine_chunks(), *arrow_columns
        )

    @staticmethod
    def _keys(degree: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(degree)) << 32, degree) | word

    def to_bytes(self) -> bytes:
        columns = {field.name: getattr(self, field.name) for field in fields(self)}
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(column)], column)
                for name, column in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
            stream.write_batch(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> "SuffixAutomaton":
        row = pa.ipc.open_stream(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        return cls(*(column.flatten() for column in row.columns))

    def matching_statistics(
        self, words: arrays.Words, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest substring ending at each word that occurs in a document with a smaller id.

        Matching is vectorised across texts. At each step a text either consumes its next word or, if no earlier
        document extends the match, follows a suffix link to a shorter match.
        """
        longest, link, first, targets = (
            column.to_numpy()
            for column in (self.longest, self.link, self.first, self.target)
        )
        keys = self._keys(self.degree.to_numpy(), self.word.to_numpy())
        unknown_id = len(self.vocabulary) + 1
        vocab_ids = pc.index_in(words.values.dictionary, self.vocabulary).fill_null(
            unknown_id
        )
        word_ids = vocab_ids.to_numpy()[words.values.indices.to_numpy()]
        match_lengths = np.zeros(len(word_ids), np.int64)

        num_earlier = np.searchsorted(self.doc_ids.to_numpy(), doc_ids)
        cursors = np.array(
            [
                words.offsets[:-1],
                words.offsets[1:],
                num_earlier,
                0 * num_earlier,
                0 * num_earlier,
            ]
        )
        while (cursors := cursors[:, cursors[0] < cursors[1]]).size:
            pos, stop, num_earlier, state, length = cursors
            for _ in range((stop - pos).min()):
                key = state << 32 | word_ids[pos]
                key_idx = np.minimum(keys.searchsorted(key), len(keys) - 1)
                can_extend = (keys[key_idx] == key) & (
                    first[targets[key_idx]] < num_earlier
                )
                consumed = can_extend | (state == 0)
                state[:] = np.where(can_extend, targets[key_idx], link[state])
                match_lengths[pos] = length[:] = np.where(
                    can_extend, length + 1, longest[state]
                )
                pos += consumed
        return match_lengths
