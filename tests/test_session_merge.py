"""The per-user session merge used by the play-session stream, against a direct computation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.streaming.jobs import _merge_by_user, _merge_sessions


def _direct(times, ttl):
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= ttl:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2000), min_size=1, max_size=60), st.integers(0, 120), st.randoms())
def test_batches_in_any_order_give_the_direct_sessions(times, ttl, rnd):
    shuffled = times[:]
    rnd.shuffle(shuffled)
    cut = sorted(rnd.sample(range(len(shuffled) + 1), k=min(3, len(shuffled) + 1)))
    batches = [shuffled[a:b] for a, b in zip([0] + cut, cut + [len(shuffled)])]
    state = np.zeros((0, 3), np.int64)
    for batch in filter(None, batches):
        state = _merge_sessions(state, np.array(batch, np.int64), ttl)
    assert state.tolist() == _direct(times, ttl)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([-5, 0, 1, 2**60]), st.integers(-500, 2000)), min_size=1, max_size=60), st.integers(0, 120), st.integers(0, 60))
def test_users_are_merged_together_but_never_joined(plays, ttl, cut):
    parts = [_merge_by_user(np.array([(user, ts, ts, 1) for user, ts in part], np.int64), ttl) for part in (plays[:cut], plays[cut:]) if part]
    want = [(user, *s) for user in sorted({p[0] for p in plays}) for s in _direct([ts for u, ts in plays if u == user], ttl)]
    assert [tuple(s) for s in _merge_by_user(np.concatenate(parts), ttl).tolist()] == want
