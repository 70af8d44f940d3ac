"""DataFrame operators of the issue load, history, profile and chart layers."""
