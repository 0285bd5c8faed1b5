"""Composed jobs over the trip inputs."""
