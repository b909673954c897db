"""Pipelines for promotion impressions and the actions attributed to them."""

from panewise.plans.promotions.click_model import click_probability_model
from panewise.plans.promotions.frequency_cap import impression_frequency_cap
from panewise.plans.promotions.join_sizing import (
    join_bound_tradeoff,
    join_state_forecast,
)
from panewise.plans.promotions.reports import (
    action_last_view,
    campaign_click_rates,
    literal_weights_score,
    view_to_action_funnel,
)
from panewise.plans.promotions.routing import envelope_router, rekey_copartition
from panewise.plans.promotions.stream_joins import (
    impression_action_join,
    impressions_without_action,
    shared_input_two_joins,
)

__all__ = [
    "action_last_view",
    "campaign_click_rates",
    "click_probability_model",
    "envelope_router",
    "impression_action_join",
    "impression_frequency_cap",
    "impressions_without_action",
    "join_bound_tradeoff",
    "join_state_forecast",
    "literal_weights_score",
    "rekey_copartition",
    "shared_input_two_joins",
    "view_to_action_funnel",
]
