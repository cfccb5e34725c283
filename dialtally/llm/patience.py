"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, ascending in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common subsequence is
    kept. Matches are extended outwards from the anchors. Each remaining gap is aligned the same way, since other
    words may be unique within it. An explicit stack of gaps avoids the recursion limit.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        begin, end, template_begin, template_end = gaps.pop()
        # A gap at the start or end of the text has no match to extend on that side.
        while (
            0 < begin < end
            and template_begin < template_end
            and text[begin] == template[template_begin]
        ):
            pairs.append((begin, template_begin))
            begin, template_begin = begin + 1, template_begin + 1
        while (
            begin < end < len(text)
            and template_begin < template_end
            and text[end - 1] == template[template_end - 1]
        ):
            end, template_end = end - 1, template_end - 1
            pairs.append((end, template_end))

        local_anchors = _find_anchors(
            text[begin:end], template[template_begin:template_end]
        )
        if anchors := [
            (begin + pos, template_begin + template_pos)
            for pos, template_pos in local_anchors
        ]:
            pairs += anchors
            bounds = [(begin - 1, template_begin - 1), *anchors, (end, template_end)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    reversed_pairs = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    if not text or not template:
        return []
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique = {
        word: pos
        for pos, word in enumerate(template)
        if text_counts[word] == template_counts[word] == 1
    }
    if unique:
        return longest_increasing_subsequence(
            [(pos, unique[word]) for pos, word in enumerate(text) if word in unique]
        )
    # A repeated notice has no unique words, so fall back to the first occurrence of the rarest shared word.
    shared_words = [word for word in template_counts if word in text_counts]
    rarest = sorted(
        shared_words, key=lambda word: text_counts[word] * template_counts[word]
    )[:1]
    return [(text.index(word), template.index(word)) for word in rarest]
