import numpy as np

from tonemill.training.adam import NUM_STATE_SLOTS, SQUARE, Adam


def test_decay_skips_inactive_rows_and_matches_full_update(monkeypatch):
    state = np.random.default_rng(1).random((NUM_STATE_SLOTS, 1000, 4), np.float32)
    adam = Adam()
    steps = range(5, 25)
    state[:SQUARE, np.arange(1000) % 5 > 0] = 0
    state[0, 0] = state[1, 5] = 0
    expected = state.copy()
    updated_row_counts = []
    original_descend = Adam._descend
    for step in steps:
        adam.update(expected, step, np.float32(0))
    monkeypatch.setattr(
        Adam,
        "_descend",
        lambda *args: updated_row_counts.append(len(args[-1]))
        or original_descend(*args),
    )
    adam.decay(state, steps)
    np.testing.assert_array_equal(state, expected)
    assert sum(updated_row_counts) == 200 * len(steps)
