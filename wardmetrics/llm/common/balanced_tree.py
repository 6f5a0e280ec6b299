"""An AVL tree of distinct, comparable keys."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """A sorted set in which every operation takes logarithmic time."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        node, found = self._root, None
        while node:
            node, found = (
                (node.left, node.key)
                if node.key >= lower_bound
                else (node.right, found)
            )
        if found is not None:
            self._root = _delete(self._root, found)
        return found

    def pop_greatest(self) -> Any:
        return self.pop_at_least(_greatest(self._root))


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _greatest(node: _Node) -> Any:
    return _greatest(node.right) if node.right else node.key


def _joined(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating if the difference is two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _joined(outer, pivot, _joined(inner, key, right))
        return _joined(
            _joined(outer, pivot, inner.left),
            inner.key,
            _joined(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _joined(_joined(left, key, inner), pivot, outer)
        return _joined(
            _joined(left, key, inner.left),
            inner.key,
            _joined(inner.right, pivot, outer),
        )
    return _joined(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _joined(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if node.left is None:
        return node.right
    predecessor = _greatest(node.left)
    return _rebalance(_delete(node.left, predecessor), predecessor, node.right)
