from hypothesis import given, settings
from hypothesis import strategies as st

from evenshelf.operators.bins import FirstFitPacker
from tests import plain

capacities = st.integers(-1, 40)
bin_limits = st.none() | st.integers(1, 9)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 30)) | st.lists(st.floats(0, 30)), capacities, bin_limits
)
def test_place_matches_linear_scan(weights, capacity, max_bins):
    packer = FirstFitPacker(capacity, max_bins)
    assigned_bins = [packer.place(weight)[0] for weight in weights]
    assert assigned_bins == plain.pack(weights, capacity, max_bins)[0]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 40)), max_size=8),
    capacities,
    bin_limits,
)
def test_place_run_matches_placing_items_individually(runs, capacity, max_bins):
    packer = FirstFitPacker(capacity, max_bins)
    assigned_bins = []
    for weight, count in runs:
        assignments = sorted(
            (start + i * stride, first_bin + i // per_bin)
            for start, stride, length, first_bin, per_bin in packer.place_run(
                weight, count
            )
            for i in range(length)
        )
        assert [item for item, _ in assignments] == list(range(count))
        assigned_bins += [bin_id for _, bin_id in assignments]
    weights = [weight for weight, count in runs for _ in range(count)]
    assert assigned_bins == plain.pack(weights, capacity, max_bins)[0]


@given(bin_limits)
def test_segment_count_is_bounded_for_long_runs(max_bins):
    packer = FirstFitPacker(100, max_bins)
    segments = [
        segment
        for weight in (60, 30, 7, 0)
        for segment in packer.place_run(weight, 10**12)
    ]
    assert sum(segment.length for segment in segments) == 4 * 10**12
    assert len(segments) < 200
