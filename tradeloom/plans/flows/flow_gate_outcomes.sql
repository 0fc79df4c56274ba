-- uses: gate_decisions
SELECT source_system_code, step_id, gate, branch_no, outcome
FROM gate_decisions
SEMI JOIN (FROM flow_file_load WHERE branch_no > 0) USING (step_id, gate)
