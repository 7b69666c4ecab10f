"""A linear-chain conditional random field over the words of whole texts.

Words are maximal runs of letters. Each word gets a score per label from its hashed
features: the word itself (the lexicon), its affixes and its character trigrams. Learned
transitions tie neighbouring words together, and forward-backward turns both into the
marginal probability of every label at every word.

A chain is a run of at most ``CHAIN`` consecutive words of one text; the next words begin
a new chain, so every word of a text of any length is labelled in bounded memory. All
steps work on arrays that hold many chains at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache

import numpy as np

CHAIN = 64
PIECE_CHARS = 400_000
FEATURE_BITS = 18
PREFIXES = (2, 3, 4, 5)
SUFFIXES = (2, 3, 4)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower-case code point."""
    chars = [chr(i) for i in range(0x110000)]
    letter = np.fromiter((c.isalpha() for c in chars), bool, len(chars))
    lower = np.arange(len(chars), dtype=np.uint32)
    for i in np.flatnonzero(letter):
        low = chars[i].lower()
        if len(low) == 1:
            lower[i] = ord(low)
    return letter, lower


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(_INVERSE)


def text_pieces(texts: list[str | None], limit: int = PIECE_CHARS) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """Batches of (strings, their row, their offset in the row's text) of about ``limit``
    characters. Longer texts are cut at white space, or anywhere if they have none."""
    strings, rows, offsets, held = [], [], [], 0
    for row, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            end = min(len(text), at + limit)
            if end < len(text):
                end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
                end = end if end > at else min(len(text), at + limit)
            if held and held + end - at > limit:
                yield strings, rows, offsets
                strings, rows, offsets, held = [], [], [], 0
            strings.append(text[at:end])
            rows.append(row)
            offsets.append(at)
            held += end - at
            at = end
    if strings:
        yield strings, rows, offsets


@dataclass
class Words:
    """The words of some strings, in order, with their hashed features."""

    string: np.ndarray  # index of the string
    start: np.ndarray  # character offsets in that string
    end: np.ndarray
    fixed: np.ndarray  # one bucket per word and feature: lexicon, prefixes, suffixes
    hashes: np.ndarray  # the same features unfolded to 64 bits
    grams: np.ndarray  # buckets of all trigrams
    gram_word: np.ndarray  # and the word each belongs to, ascending

    def __len__(self) -> int:
        return len(self.start)


def find_words(strings: list[str]) -> Words:
    """Split strings into words and hash their features."""
    letter_of, lower_of = _letters()
    joined = "\n" + "\n".join(strings) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letter_of[codes]
    change = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = change[::2], change[1::2]
    size = 1 << max(16, int(len(codes) + 1).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((lower_of[codes].astype(np.uint64) + np.uint64(7)) * power[: len(codes)], out=total[1:])

    def span(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
        mixed = (total[b] - total[a]) * inverse[a] + np.uint64(kind * 0x632BE59BD9B4E019 % (1 << 64))
        mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)

    length = end - start
    hashes = [span(start, end, 1)]
    hashes += [span(start, np.minimum(end, start + n), 2 + n) for n in PREFIXES]
    hashes += [span(np.maximum(start, end - n), end, 20 + n) for n in SUFFIXES]
    stacked = np.stack(hashes, 1) if len(start) else np.zeros((0, 1 + len(PREFIXES) + len(SUFFIXES)), np.uint64)
    shift = np.uint64(64 - FEATURE_BITS)
    count = np.maximum(length - 2, 0)
    gram_word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(gram_word)) - np.repeat(np.cumsum(count) - count, count) + start[gram_word]
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    first = np.cumsum(sizes) - sizes + 1
    string = np.searchsorted(first, start, "right") - 1
    base = first[string] if len(start) else start
    return Words(string, start - base, end - base, (stacked >> shift).astype(np.int32), stacked, (span(at, at + 3, 50) >> shift).astype(np.int32), gram_word)


def find_all_words(texts: list[str]) -> Words:
    """``find_words`` piece by piece, for many texts that are kept in memory."""
    parts, seen = [], 0
    for strings, rows, _ in text_pieces(texts):
        part = find_words(strings)
        part.string = np.array(rows, np.int32)[part.string]
        part.gram_word = (part.gram_word + seen).astype(np.int32)
        seen += len(part)
        parts.append(part)
    parts = parts or [find_words([])]
    return Words(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Words)))


def chain_places(string: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each word: its chain and its place there; and the number of chains."""
    if not len(string):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    new = np.r_[True, string[1:] != string[:-1]]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    within = np.arange(len(string)) - first
    chain = np.cumsum(within % CHAIN == 0) - 1
    return chain, within % CHAIN, int(chain[-1]) + 1


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Marginals of (place, chain, label) scores, and the expected label pairs if asked.

    ``real`` marks the places that hold words; each chain's words come first."""
    steps, chains, labels = scores.shape
    move = np.exp(transitions)
    weight = np.exp(scores - scores.max(2, keepdims=True))
    ahead, scale = np.empty_like(weight), np.empty((steps, chains, 1), weight.dtype)
    state = weight[0]
    for t in range(steps):
        if t:
            state = (state @ move) * weight[t]
        scale[t] = state.sum(1, keepdims=True)
        state = state / scale[t]
        ahead[t] = state
    expected = np.zeros((labels, labels)) if pairs else None
    behind = np.ones((chains, labels), weight.dtype)
    for t in range(steps - 1, 0, -1):
        arriving = weight[t] * behind / scale[t] * real[t][:, None]
        if pairs:
            expected += (ahead[t - 1].T @ arriving) * move
        behind = np.where(real[t][:, None], arriving @ move.T, 1)
        ahead[t - 1] *= behind
    return ahead, expected


@dataclass
class WordModel:
    """A trained chain model: feature weights, label biases and transitions."""

    labels: list
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        total = np.tile(self.bias, (len(words), 1))
        for column in range(words.fixed.shape[1]):
            total += self.weights[words.fixed[:, column]]
        if len(words.grams):
            first = np.flatnonzero(np.r_[True, words.gram_word[1:] != words.gram_word[:-1]])
            total[words.gram_word[first]] += np.add.reduceat(self.weights[words.grams], first, 0)
        return total

    def marginals(self, words: Words) -> np.ndarray:
        """The probability of each label at each word."""
        chain, place, chains = chain_places(words.string)
        if not chains:
            return np.zeros((0, len(self.labels)), np.float32)
        steps = int(place.max()) + 1
        scores, real = np.zeros((steps, chains, len(self.labels)), np.float32), np.zeros((steps, chains), bool)
        scores[place, chain] = self.scores(words)
        real[place, chain] = True
        return forward_backward(scores, real, self.transitions)[0][place, chain]


def train(words: Words, chains: np.ndarray, truth: np.ndarray, labels: list, epochs: int = 6, batch: int = 256, rate: float = 0.05, decay: float = 1e-6, seed: int = 7) -> WordModel:
    """Fit by gradient ascent on the likelihood of whole chains.

    ``chains`` holds a word index (or -1 past the end) per chain and place, ``truth`` the
    label index there. Each step takes ``batch`` chains."""
    width, size = len(labels), 1 << FEATURE_BITS
    model = WordModel(labels, np.zeros((size, width), np.float32), np.zeros(width, np.float32), np.zeros((width, width), np.float32))
    parts = [model.weights, model.bias, model.transitions]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    gram_first = np.searchsorted(words.gram_word, np.arange(len(words) + 1))
    random, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = random.permutation(len(chains))
        for at in range(0, len(order), batch):
            index, target = chains[order[at : at + batch]].T, truth[order[at : at + batch]].T
            real = index >= 0
            used = index[real]
            count = gram_first[used + 1] - gram_first[used]
            owner = np.repeat(np.arange(len(used)), count)
            gram = words.grams[np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + gram_first[used][owner]]
            part = Words(used, used, used, words.fixed[used], words.hashes[:0], gram, owner)
            scores = np.zeros((*index.shape, width), np.float32)
            scores[real] = model.scores(part)
            marginal, expected = forward_backward(scores, real, model.transitions, pairs=True)
            error = np.eye(width, dtype=np.float32)[target[real]] - marginal[real]
            buckets = np.concatenate([part.fixed.ravel(), gram])
            source = np.concatenate([np.repeat(np.arange(len(used)), part.fixed.shape[1]), owner])
            grown = np.stack([np.bincount(buckets, error[source, k], size) for k in range(width)], 1)
            both = real[1:] & real[:-1]
            seen = np.bincount(target[:-1][both] * width + target[1:][both], minlength=width * width).reshape(width, width)
            step += 1
            for p, m, s, g in zip(parts, means, squares, (grown, error.sum(0), seen - expected), strict=True):
                g = g / len(used) - decay * p
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model
