"""General distributed operators; none of them knows about wells."""
