"""Link analysis and risk propagation on graphs of clients, cards and terminals."""
