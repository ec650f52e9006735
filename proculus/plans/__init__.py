"""Plans: conformed tables, marts, dashboards, questions, reports, profiling and chat analytics."""
