"""Statistical volatility models. All take tradable ticks and aggregate them into bars before fitting."""
