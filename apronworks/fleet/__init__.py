"""Aircraft component telemetry: staging, trends, health, costs, survival and experiment analysis."""
