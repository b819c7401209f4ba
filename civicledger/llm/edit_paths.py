"""Edit sequences that share their beginnings, compared without writing them out.

A sequence is a node: its last edit and a link to the sequence before it, so
one more edit costs one node however long the sequence is.  Nodes are found
again by a rolling hash of the whole sequence; a hit counts only if its link and
edit are the same, so equal sequences are always the same node and a collision
of hashes changes nothing.  Two sequences are compared by their longest common
prefix, which jumps of 1, 2, 4, ... edits towards the start find in a logarithmic
number of steps.
"""

from __future__ import annotations

HASH_BASE = 1_000_003
HASH_SIZE = (1 << 61) - 1


class EditPaths:
    def __init__(self, hash_size: int = HASH_SIZE):
        self.hash_size = hash_size
        self.edit = [""]
        self.length = [0]
        self.hash = [0]
        self.jumps: list[tuple[int, ...]] = [()]
        self.known: dict[int, int] = {}

    def extend(self, path: int, edit: str) -> int:
        """The sequence ``path`` followed by ``edit``."""
        digest = (self.hash[path] * HASH_BASE + ord(edit)) % self.hash_size
        slot = digest
        while (node := self.known.get(slot)) is not None:
            if self.jumps[node][0] == path and self.edit[node] == edit:
                return node
            slot += self.hash_size
        jumps = [path]
        while len(further := self.jumps[jumps[-1]]) >= len(jumps):
            jumps.append(further[len(jumps) - 1])
        node = self.known[slot] = len(self.edit)
        self.edit.append(edit)
        self.length.append(self.length[path] + 1)
        self.hash.append(digest)
        self.jumps.append(tuple(jumps))
        return node

    def beginning(self, path: int, length: int) -> int:
        """The first ``length`` edits of ``path``."""
        while extra := self.length[path] - length:
            path = self.jumps[path][extra.bit_length() - 1]
        return path

    def before(self, left: int, right: int) -> bool:
        """Whether ``left`` comes before ``right`` in alphabetical order."""
        shorter = min(self.length[left], self.length[right])
        a, b = self.beginning(left, shorter), self.beginning(right, shorter)
        if a == b:
            return self.length[left] < self.length[right]
        for level in reversed(range(len(self.jumps[a]))):
            if level < len(self.jumps[a]) and self.jumps[a][level] != self.jumps[b][level]:
                a, b = self.jumps[a][level], self.jumps[b][level]
        return self.edit[a] < self.edit[b]

    def text(self, path: int) -> str:
        edits = []
        while path:
            edits.append(self.edit[path])
            path = self.jumps[path][0]
        return "".join(reversed(edits))
