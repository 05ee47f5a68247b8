"""Jobs and reports on bank marketing calls, covering deposit subscriptions and credit defaults."""
