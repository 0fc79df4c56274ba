"""Step flows: workflows of named steps, where data-driven conditions (gates) select what runs and the next step."""
