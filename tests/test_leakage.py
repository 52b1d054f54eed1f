"""Test that future events do not leak into model features."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.functions.clock import DAY, WEEK
from ebbline.operators import features, survival
from tests.samples import event, make_dataframe
from tests.support import assert_same_rows, to_sorted_tuples

AS_OF, HORIZON = 30 * DAY, 2 * DAY

EVENTS = st.lists(
    st.builds(
        event,
        user=st.sampled_from(["a", "b", None]),
        time=st.builds(
            lambda day, offset: day * DAY + offset,
            st.sampled_from([7, 14, 21, 28, 30]),
            st.integers(-1, 1),
        ),
        name=st.sampled_from(["login", "purchase", "add_to_cart"]),
        session=st.none() | st.integers(1, 3),
        page=st.sampled_from(["/", "/pay", None]),
        ms=st.none() | st.integers(0, 2000),
        country=st.sampled_from(["US", "DE", None]),
    ),
    min_size=20,
)

few_examples = settings(max_examples=4, deadline=None, database=None)


@few_examples
@given(rows=EVENTS)
def test_post_cutoff_events_affect_only_the_label(spark, rows):
    history = [row for row in rows if row["event_timestamp"] <= AS_OF - HORIZON]
    full_df, pre_cutoff_df = (
        features.build_snapshot(
            make_dataframe(spark, "flat_events", events), HORIZON, AS_OF
        )
        for events in (rows, history)
    )
    assert_same_rows(full_df.drop("churned"), pre_cutoff_df.drop("churned"))
    retained_users = {
        row["user_pseudo_id"]
        for row in rows
        if AS_OF - HORIZON < row["event_timestamp"] <= AS_OF
    }
    assert all(
        churned == (user not in retained_users)
        for user, churned in to_sorted_tuples(full_df, "user_pseudo_id", "churned")
    )


@few_examples
@given(rows=EVENTS)
def test_weekly_covariates_use_only_prior_weeks(spark, rows):
    boundary_events = [event(user, time) for user in "ab" for time in (0, AS_OF)]
    first_two_weeks = [row for row in rows if row["event_timestamp"] < 2 * WEEK]
    panels = (
        survival.covariate_panel(
            make_dataframe(spark, "flat_events", boundary_events + events),
            AS_OF,
            HORIZON,
        ).filter("period <= 3")
        for events in (rows, first_two_weeks)
    )
    assert_same_rows(*panels)
