"""Service monitoring: rates, gauges, dashboards, alerts and notifications."""
