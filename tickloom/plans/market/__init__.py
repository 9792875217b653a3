"""Jobs that compare price movements across symbols."""
