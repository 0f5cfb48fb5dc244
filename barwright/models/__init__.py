"""Models that forecast the next adjusted close: ridge regression and gradient-boosted trees."""
