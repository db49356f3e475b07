"""Weekly time series forecasting.

Each series is one row, as returned by `Panel.series`: `dealer_id`, `part_no`, a `history` array from `first_week`
through `origin`, and the dealer's series count in `dealer_series`. `splits.split_at` adds the forecast `horizon`.
Spark splits, samples, ranks and joins these rows; array computations are vectorized across series with NumPy.

Models are specified as strings. `mean` is a base model, `mean:26` overrides its parameter,
`clipped>log>mean` applies two transforms first, and `mean+ses` is the unweighted average of two models.
"""
