import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.functions.fingerprint import fingerprint_batch
from ebbline.models.matrix import with_bucket
from tests.brute_force import fingerprint
from tests.samples import make_dataframe, mart_row
from tests.support import to_sorted_tuples

KNOWN_FINGERPRINTS = [
    ("", -7286425919675154353, 3),
    ("1234567.89012345", 1369051435658466898, 8),
    ("1234567.8901234567", -6748168324167209112, 2),
    ("A", -1531450017087491052, 2),
    ("a" * 40, 2168401864796137711, 1),
    ("a" * 100, -5292745882565470998, 8),
    ("u0000000", -6728340986623312678, 8),
    ("é漢", -6087545734043582726, 6),
]


def test_fingerprints_and_buckets_match_known_values(spark):
    users = make_dataframe(
        spark, "user_mart", [mart_row(key) for key, _, _ in KNOWN_FINGERPRINTS]
    )
    assert (
        to_sorted_tuples(with_bucket(users), "user_pseudo_id", "fingerprint", "bucket")
        == KNOWN_FINGERPRINTS
    )


def test_matches_guava_across_key_lengths(spark):
    keys = [
        "".join(chr(33 + (length + 7 * i) % 90) for i in range(length))
        for length in range(270)
    ]
    assert fingerprint_batch(pa.array(keys)).to_pylist() == [
        fingerprint(spark, key) for key in keys
    ]


@settings(deadline=None, database=None)
@given(keys=st.lists(st.none() | st.text(max_size=80)), skipped=st.integers(0, 2))
def test_matches_guava_for_sliced_arrays_of_arbitrary_strings(spark, keys, skipped):
    expected = [
        None if key is None else fingerprint(spark, key) for key in keys[skipped:]
    ]
    assert (
        fingerprint_batch(pa.array(keys, pa.string())[skipped:]).to_pylist() == expected
    )
